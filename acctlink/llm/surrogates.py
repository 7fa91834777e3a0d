"""Replace personal data in texts by made-up values of the same kind and form.

The same value gets the same surrogate everywhere, whatever its spelling, so a reader
can still follow who is who; different values get different ones. Surrogates follow
from a secret key. All steps are column expressions and joins.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlink.llm.tables import stored, with_row
from acctlink.sources.tables import read_table

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|госпожа"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин|господин"
#: Titles of women and men alike, which may also follow another title.
OTHER_TITLES = "Dr|Prof|Professor|Dra|Доктор|доктор|Профессор|профессор"
TITLES = f"{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES}"
LETTER = r"[\p{L}\p{M}]"
#: A name of two letters or more, without a possessive's ending.
WORD = rf"\p{{Lu}}(?={LETTER}|['’-]{LETTER}){LETTER}*+(?:['’-](?!s(?!{LETTER})){LETTER}++)*+"
#: What may stand before or between names: initials and words such as "von" or "de la".
LINK = r"(?:(?:\p{Lu}\.|von|van|der|den|zu|zum|de|del|la|las|los|le|du|des|di|da|y|e) ?)*+"
TITLED = rf"(?<![\p{{L}}\p{{N}}])(?:{TITLES})(?:\.? (?:{OTHER_TITLES})(?=[. ]))*+\.? {LINK}{WORD}(?: {LINK}{WORD})*+"
GAP = r"[ ./()-]{0,2}"
HEX = r"[0-9A-Fa-f]{1,4}"
IPV4 = r"(?:\d{1,3}\.){3}\d{1,3}"
#: Eight groups, or fewer around "::" after a first group that hosts can have.
IPV6 = rf"{HEX}(?::{HEX}){{7}}|[23Ff][0-9A-Fa-f]{{3}}(?::{HEX}){{0,6}}::(?:(?:{HEX}:){{0,5}}(?:{IPV4}|{HEX}))?"
#: In fours, with three more digits for issuers of long numbers; then the forms that need a valid check digit.
CARD = r"(?:5[0678]|6\d)\d\d(?:[ -]\d{4}){3}[ -]\d{3}|(?:\d{4}[ -]?){3}\d{4}|[2-6]\d{3}[ -]?\d{6}[ -]?\d{4,5}|[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{3}){3}"
#: An international bank account number, in fours or without spaces, and a US social security number.
IBAN = r"[A-Z]{2}\d\d(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})"
SOCIAL_SECURITY = r"\d{3}-\d\d-\d{4}"
OCTET = r"(0{0,2}\d|0?\d\d|1\d\d|2[0-4]\d|25[0-5])"
#: The network of a private address, and the two numbers after it.
PRIVATE = rf"^(10\.\d+|192\.168|127\.\d+|169\.254|172\.(?:1[6-9]|2\d|3[01]))\.{OCTET}\.{OCTET}$"
IN_FOURS = r"^(?:\d{4}[ -]?){4}$|^(?:\d{4}[ -]){4}\d{3}$"
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: The lengths of numbers in North America, France, Spain and Britain are known; elsewhere six digits together end one.
ABROAD = (
    rf"(?:\+|00)(?:1(?:{GAP}\d){{10}}|3[34](?:{GAP}\(0\))?(?:{GAP}\d){{9}}|44(?:{GAP}\(0\))?(?:{GAP}\d){{9,10}}"
    rf"|(?!1|3[34]|44)(?=\d(?:{GAP}\d){{7}})[2-9]\d{{0,2}}(?:{GAP}\d{{1,5}}(?!\d)){{0,5}}(?:{GAP}\d{{6,12}})?)"
)
#: Numbers without a country code: North American, French, German and British, Spanish.
AT_HOME = (
    r"1?[2-9]\d\d[2-9]\d{6}|\(\d{3}\)\d{3}[ .-]?\d{4}|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})"
    r"|\(?0[1-9]\d{1,3}(?:\) ?|[ /-])(?:\d{5,8}|\d{3,4} \d{4})|[67]\d\d(?: \d{3} \d{3}|(?: \d\d){3})"
)

#: All but names.
PERSONAL = "|".join([
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    rf"(?=[0-9A-Fa-f]{{1,4}}:)(?<![\w:.])(?:{IPV6})(?![\w:])",
    # A letter or "version" in front makes it the number of a release.
    rf"(?<![\w.])(?<!ersion ){IPV4}(?!\.?\d)",
    rf"(?<![\w-])(?:{IBAN}|{SOCIAL_SECURITY})(?![\w-])",
    rf"(?=\d)(?<![\w+-])(?:{CARD})(?![\d-])",
    r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\d)",
    rf"(?=[\d+(])(?<![\w.+-])(?:{ABROAD}|{AT_HOME})(?![\d-])",
])
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he ja jo ka ke la le lo ma me mo na ne no pa pe ra re ro sa ta".split(),
    "cyrillic": "ба бе бо ва ве во га го да де до за зо ка ко ла ле ло ма ме мо на не но па по ра ре ро са со та".split(),
}


def may_hold_entities(text: Column) -> Column:
    """A quick look that no text with a match fails; most texts need no more."""
    some = text.contains("@") | text.contains("::") | text.rlike(r"\d[\d.()/ -]{6}|:[0-9A-Fa-f]{1,4}:[0-9A-Fa-f]{1,4}:")
    for title in TITLES.split("|"):
        some = some | text.contains(f"{title} ") | text.contains(f"{title}. ")
    return some


def dialled(value: Column) -> Column:
    """Country code or leading 0, "+", and the other digits: the same for +49 (0)30, 0049 30 and +4930."""
    digits = F.regexp_replace(F.regexp_replace(value, r"\(0\)|^00", ""), r"\D", "")
    apart = F.regexp_extract(value, r"^(?:\+|00)(\d{1,3})\D", 1)
    abroad = F.when(apart != "", apart).otherwise(F.regexp_extract(digits, COUNTRY, 0))
    code = F.when(value.rlike(r"^(\+|00)"), abroad).otherwise(F.regexp_extract(digits, r"^(0|1(?=\d{10}$))", 0))
    return F.concat(code, F.lit("+"), F.substring(digits, F.length(code) + 1, F.length(digits)))


def eight_groups(value: Column) -> Column:
    """An IPv6 address in full, without leading zeros."""
    last = F.transform(F.split(F.regexp_extract(value, rf"{IPV4}$", 0), r"\."), lambda x: F.lpad(F.conv(x, 10, 16), 2, "0"))
    tail = F.concat_ws(":", F.concat(F.get(last, F.lit(0)), F.get(last, F.lit(1))), F.concat(F.get(last, F.lit(2)), F.get(last, F.lit(3))))
    plain = F.lower(F.when(value.contains("."), F.concat(F.regexp_replace(value, rf"{IPV4}$", ""), tail)).otherwise(value))
    halves = F.split(plain, "::")
    groups = [F.filter(F.split(F.coalesce(F.get(halves, F.lit(k)), F.lit("")), ":"), lambda x: x != "") for k in range(2)]
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(groups[0]) - F.size(groups[1]))
    return F.array_join(F.transform(F.concat(groups[0], zeros, groups[1]), lambda x: F.regexp_replace(x, "^0+(?=.)", "")), ":")


def titled_names(text: Column) -> Column:
    """Each name word that follows a title: how it may be ``spelled``, its ``kind`` and ``same``.

    The first of several is a given name, of unknown gender where the title does not tell.
    """
    def each(found: Column) -> Column:
        woman, man = (found.rlike(rf"^(?:{titles})[. ]") for titles in (FEMALE_TITLES, MALE_TITLES))
        words = F.regexp_extract_all(F.regexp_replace(found, rf"^(?:(?:{TITLES})\.? )+", ""), F.lit(rf"(?<![\p{{L}}\p{{M}}'’-]){WORD}"), F.lit(0))
        given = F.when(woman, "woman").when(man, "man").otherwise("family")
        return F.flatten(F.transform(words, lambda word, k: F.transform(
            F.array(word, F.upper(word), F.when(F.upper(word) == word, F.initcap(word)).otherwise(word)),
            lambda spelled: F.struct(
                spelled.alias("spelled"), F.when((k == 0) & (F.size(words) > 1), given).otherwise("family").alias("kind"), F.lower(word).alias("same"),
            ),
        )))

    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(0)), each)))


def personal_pattern(names: Column) -> Column:
    """What to replace in a text: ``PERSONAL``, and all mentions of its ``names``, with or without a title."""
    longest = F.array_sort(F.array_distinct(F.transform(names, lambda x: F.struct((-F.length(x["spelled"])).alias("n"), x["spelled"].alias("spelled")))))
    mention = F.concat(F.lit(r"|(?=\p{Lu})(?<![\p{L}\p{M}\p{N}_])(?:"), F.array_join(longest["spelled"], "|"), F.lit(r")(?![\p{L}\p{M}\p{N}_])"))
    return F.concat(F.lit(PERSONAL), F.when(F.size(names) > 0, mention).otherwise(""))


def found_entities(text: Column, pattern: Column, names: Column) -> Column:
    """Each match in order: ``value`` as written, ``kind``, and ``same``, what all its spellings share.

    The kind is null for what only looks like a card number: its check digit is wrong.
    """
    digits = lambda x: F.regexp_replace(x, r"\D", "")

    def classify(value: Column) -> Column:
        # A word that is a given name once is one throughout its text.
        name = F.array_max(F.transform(F.filter(names, lambda x: x["spelled"] == value), lambda x: F.struct(x["kind"].alias("kind"), x["same"].alias("same"))))
        kind = (
            F.when(value.contains("@"), "email").when(value.contains(":"), "address6").when(~value.rlike(r"\d"), name["kind"])
            .when(value.rlike(rf"^{IPV4}$"), "address").when(value.rlike(rf"^(?:{IBAN}|{SOCIAL_SECURITY})$"), "account")
            .when(value.rlike(IN_FOURS) | value.rlike(f"^(?:{CARD})$") & F.call_function("luhn_check", digits(value)), "card")
            .when(~value.rlike(f"^(?:{CARD})$"), "phone")
        )
        return F.struct(value.alias("value"), kind.alias("kind"), name["same"].alias("name"))

    def describe(row: Column) -> Column:
        value, kind = row["value"], row["kind"]
        same = (
            F.when(kind.isin("card", "account"), digits(value)).when(kind == "phone", dialled(value)).when(kind == "address6", eight_groups(value))
            .when(kind.isin("woman", "man", "family"), row["name"]).otherwise(F.lower(value))
        )
        return F.struct(value.alias("value"), kind.alias("kind"), same.alias("same"))

    return F.transform(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), classify), describe)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def permuted(key: str, salt: Column, number: Column, high: Column, low: Column) -> Column:
    """Another number below ``high * low`` for each; two different ones never share theirs.

    A keyed permutation, a step of one, and the permutation's inverse: no number stays.
    """
    def moved(number: Column, rounds: range, sign: int) -> Column:
        def move(x: Column, k: Column) -> Column:
            even = k % 2 == 0
            digest = F.sha2(F.concat_ws("\x1f", F.lit(key), salt, k.cast("string"), F.when(even, x["low"]).otherwise(x["high"]).cast("string")), 256)
            by = sign * F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            return F.struct(
                F.when(even, F.pmod(x["high"] + by, high)).otherwise(x["high"]).alias("high"),
                F.when(even, x["low"]).otherwise(F.pmod(x["low"] + by, low)).alias("low"),
            )

        start = once(number, lambda n: F.struct(F.floor(n / low).cast("long").alias("high"), F.pmod(n, low).alias("low")))
        return F.aggregate(F.array(*map(F.lit, rounds)), start, move, lambda x: x["high"] * low + x["low"])

    return moved(F.pmod(moved(number, range(4), 1) + 1, high * low), range(3, -1, -1), -1)


def in_small_range(kind: Column, same: Column) -> Column:
    """Whether a value's surrogate must come from so few that texts may hold most of them."""
    return (kind == "address") & same.rlike(PRIVATE) | (kind == "phone") & same.rlike(r"\+\d{1,8}$")


def permuted_surrogate(key: str, kind: Column, same: Column) -> Column:
    """For values in a small range: another private address of the network, or another short phone number."""
    long = lambda x: F.lit(x).cast("long")
    net, code = F.regexp_extract(same, PRIVATE, 1), F.substring_index(same, "+", 1)
    host = F.regexp_extract(same, PRIVATE, 2).cast("long") * 256 + F.regexp_extract(same, PRIVATE, 3).cast("long")
    new_host = permuted(key, net, host, long(256), long(256))
    rest = F.substring_index(same, "+", -1)
    n = F.length(rest)
    new_rest = permuted(key, F.concat(code, F.lit("+"), n.cast("string")), rest.cast("long"), F.pow(F.lit(10), n - 4).cast("long"), long(10_000))
    address = once(new_host, lambda x: F.concat_ws(".", net, F.floor(x / 256).cast("string"), (x % 256).cast("string")))
    return F.when(kind == "address", address).otherwise(F.concat(code, F.lit("+"), F.lpad(new_rest.cast("string"), n, "0")))


def surrogate(key: str, kind: Column, same: Column, turn: int) -> Column:
    """A value of the same kind, drawn by key; others, out of more, for each ``turn``."""
    def number(k: int) -> Column:  # a digest has eight of 28 bits
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, same, F.lit(f"{turn}.{k // 8}")), 256)
        return F.conv(F.substring(digest, 1 + 7 * (k % 8), 7), 16, 10).cast("long")

    digits = F.concat(*[F.lpad((number(k) % 1_000_000).cast("string"), 6, "0") for k in range(5)])
    n = F.length(same)

    def syllables(script: str, first: int, count: int) -> Column:
        table = F.array(*map(F.lit, SYLLABLES[script]))
        return F.concat(*[F.element_at(table, (number(k) % len(SYLLABLES[script]) + 1).cast("int")) for k in range(first, first + count)])

    script = same.rlike(r"\p{IsCyrillic}")
    name = F.when(script, syllables("cyrillic", 0, 3 + turn)).otherwise(syllables("latin", 0, 3 + turn))
    ending = lambda latin, cyrillic: F.when(script, cyrillic).otherwise(latin)
    area = (F.substring(digits, 1, 1).cast("int") % 8 + 2).cast("string")
    code = F.substring_index(same, "+", 1)
    phone = F.concat(code, F.lit("+"), area, F.substring(digits, F.lit(2), n - F.length(code) - 2))
    body = F.concat(F.substring(same, 1, 1), F.substring(digits, F.lit(1), n - 2))
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))[0]
    card = F.concat(body, F.when(F.call_function("luhn_check", same), check).otherwise((check + 1 + number(3) % 9) % 10).cast("string"))
    public = [*range(11, 123), *([*range(128, 169), *range(173, 192), *range(193, 224)] if turn > 2 else [])]
    net = F.element_at(F.array(*map(F.lit, public)), (number(0) % len(public) + 1).cast("int"))
    address = F.concat_ws(".", *[x.cast("string") for x in (net, number(1) % 256, number(2) % 256, number(3) % 254 + 1)])
    # Local and link-local addresses keep their first group, others stay public.
    first = F.when(same.rlike("^f[cdef]"), F.substring_index(same, ":", 1)).otherwise(F.concat(F.lit("2"), F.lpad(F.lower(F.hex(number(0) % 4096)), 3, "0")))
    address6 = F.concat_ws(":", first, *[F.lower(F.hex(number(k) % 65536)) for k in range(1, 8)])
    email = F.concat(syllables("latin", 0, 4 + turn), (number(4 + turn) % 10_000).cast("string"), F.lit("@example."), F.regexp_extract(same, r"([^.]+)$", 1))
    return (
        F.when(kind == "woman", F.concat(name, ending("na", "на"))).when(kind == "man", F.concat(name, ending("n", "н")))
        .when(kind == "family", F.concat(name, ending("ver", "вер"))).when(kind == "email", email)
        .when(kind == "address", address).when(kind == "address6", address6).when(kind == "card", card)
        .when(kind == "account", F.substring(digits, F.lit(1), n)).otherwise(phone)
    )


def choose_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``surrogate`` for each distinct (kind, same), none used twice.

    Values in a small range are permuted, so even texts that hold all of them can be
    served. The others draw, and whoever draws a value that is taken or found in the
    texts draws again, out of more, until all differ.
    """
    known = stored(entities.where("kind is not null").select("kind", "same").distinct(), "entities")
    few = in_small_range(F.col("kind"), F.col("same"))
    # No value is drawn from a small range, so these need no comparison.
    others = known.where(few).withColumn("surrogate", permuted_surrogate(key, F.col("kind"), F.col("same")))
    drawing = known.where(~few)
    drawn, waiting, turn = None, drawing, 0
    while True:
        new = waiting.withColumn("surrogate", surrogate(key, F.col("kind"), F.col("same"), turn))
        taken = known.select(F.col("same").alias("surrogate"))
        if drawn is not None:
            taken = taken.union(drawn.select("surrogate"))
        free = new.join(taken.distinct(), "surrogate", "left_anti")
        first = free.groupBy("surrogate").agg(F.min(F.struct("kind", "same")).alias("owner")).select("owner.kind", "owner.same", "surrogate")
        drawn = stored(first if drawn is None else drawn.union(first), "surrogates")
        waiting = drawing.join(drawn, ["kind", "same"], "left_anti")
        if waiting.isEmpty():
            return drawn.union(others.select(drawn.columns))
        turn += 1


def in_form_of(value: Column, kind: Column, new: Column) -> Column:
    """The surrogate with the original's punctuation and capitals."""
    # A phone number's 00 or (0) stays: as letters, it is no digit to replace.
    shape = F.when(kind == "phone", F.regexp_replace(F.regexp_replace(value, r"^00", "oo"), r"\(0\)", "(o)")).otherwise(value)
    upto = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), r"\D", ""))
    drawn = F.regexp_replace(new, r"\D", "")
    numbers = F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(drawn, upto(i), F.lit(1))).otherwise(c)), "")
    numbers = F.translate(numbers, "o", "0")
    capitals = (F.upper(value) == value) & (F.lower(value) != value)
    written = F.when(capitals, F.upper(new)).when(kind == "email", new).otherwise(F.initcap(new))
    return F.when(kind.isin("card", "phone", "account"), numbers).when(kind.isin("address", "address6"), new).otherwise(written)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Texts with e-mail and network addresses, phone, card, account and social security
    numbers, and names replaced.

    Names are all capitalized words after a title; they are replaced wherever their text
    mentions them.

    ``docs``: doc_id, text. Returns doc_id, text and n_replaced. A null text stays null.
    Documents that share an id are treated apart. Phone numbers keep their country code
    and card numbers their first digit and a right or wrong check digit; private network
    addresses stay private, and IPv6 addresses are written in full; names keep gender, script and capitals. Secrets such as
    access tokens are not personal data and stay.
    """
    source = with_row(docs, "text")
    touched = source.where(may_hold_entities(F.col("text"))).withColumn("names", titled_names(F.col("text")))
    touched = touched.withColumn("found", found_entities(F.col("text"), personal_pattern(F.col("names")), F.col("names")))
    each = stored(touched.select("row", F.posexplode("found").alias("place", "entity")).select("row", "place", "entity.*"), "personal")
    new = each.join(choose_surrogates(each, key), ["kind", "same"], "left")
    new = new.withColumn("written", F.coalesce(in_form_of(F.col("value"), F.col("kind"), F.col("surrogate")), "value"))
    by_row = new.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "written"))).alias("new"), F.count("kind").alias("n"))
    # The text between matches, each piece followed by the surrogate that comes next.
    pieces = F.split("text", personal_pattern(titled_names(F.col("text"))), -1)
    text = F.array_join(F.zip_with(pieces, F.col("new.written"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return source.join(by_row, "row", "left").select(
        "doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_replaced"),
    )


def shareable_texts(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    ``key`` is the caller's secret, by default the setting ``spark.acctlink.surrogateKey``.
    Without either a new one is drawn, so another run gives other surrogates.
    """
    key = key or spark.conf.get("spark.acctlink.surrogateKey", None) or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, tables, "documents"), key)
