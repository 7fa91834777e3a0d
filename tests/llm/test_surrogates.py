"""Personal data in made-up texts: form, coreference and distinctness of surrogates."""

from __future__ import annotations

import ipaddress
import re

from pyspark.sql import functions as F

from acctlink.llm.surrogates import choose_surrogates, replace_personal_data

# All names, numbers and addresses here are made up for the test.
TEXTS = [
    "Write to Ann.Lee@mail.example.org or call +1 (275) 555-5927. Mrs Anna Kovač met Mr Kovač.",
    "ann.lee@mail.example.org! Phone 275-555-5927, +1 275 555 5927; host 173.33.203.46, and 10.1.2.3.",
    "Card 4325333224260179 or 4539-1488-0343-6467. MR SMITH; Mr SMITH; Господин Иванов; Herr Otto Braun",
    "Version 1.2.3.4.5 and 2026-01-01, token = f3ef4d6b2755a36d7d9c",
    None, "", "nothing",
]


def test_surrogates_keep_form_and_identity(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    a, b, c = (got[i].text for i in range(3))
    email = re.search(r"\S+@example\.org", a)[0]
    assert email in b and "Lee" not in a and "lee" not in b
    phone = re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", a)[0]
    digits = re.sub(r"\D", "", phone)
    assert digits != "12755555927" and f"+1 {digits[1:4]} {digits[4:7]} {digits[7:]}" in b
    woman, family = re.search(r"Mrs (\w+) (\w+) met", a).groups()
    assert woman.endswith("na") and woman != "Anna" and f"Mr {family}." in a and family != "Kovač"
    assert re.search(r"host \d+\.\d+\.\d+\.\d+, and 10\.1\.\d+\.\d+\.", b) and "173.33.203.46" not in b
    cards = re.search(r"Card (4\d{15}) or (4\d{3}-\d{4}-\d{4}-\d{4})\.", c).groups()
    luhn = lambda n: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(re.sub(r"\D", "", n)))) % 10 == 0
    assert [luhn(n) for n in cards] == [luhn("4325333224260179"), luhn("4539148803436467")]
    assert re.search(r"Mr [A-Z]+;", c) and re.search(r"Господин [А-Я][а-я]+;", c) and re.search(r"Herr \w+n \w+$", c)
    assert [got[i].text for i in (3, 4, 5, 6)] == TEXTS[3:]
    assert got[0].n_replaced == 5 and got[4].n_replaced == 0


# Made up for the test, or reserved for examples.
FORMS = {
    "phone": [
        "+49 30 12345678", "+33 1 23 45 67 89", "+34 612 345 678", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+4930 12345678", "0049 30 12345678",
        "(212)555-0134", "2125550134", "12125550134", "+12125550134", "030 12345678", "0171/1234567", "01 23 45 67 89", "020 7946 0958", "612 345 678",
    ],
    "card": ["3782 822463 10005", "378282246310005", "3056 930902 5904", "4222222222222", "6304000000000000000", "6304 0000 0000 0000 000"],
    "address6": ["2001:db8::1", "2001:0DB8:0:0:0:0:0:1", "fe80::1ff:fe23:4567:890a", "2001:db8:1:2:3:4:5:6", "2001:db8::192.0.2.1"],
}


def test_each_form_is_found(spark):
    forms = [(kind, value) for kind, values in FORMS.items() for value in values]
    docs = spark.createDataFrame([(i, f"Reach {v}, or {v}.") for i, (_, v) in enumerate(forms)], "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    new = {}
    for i, (kind, value) in enumerate(forms):
        first, again = re.fullmatch(r"Reach (.+), or (.+)\.", got[i].text).groups()
        new[value] = first
        assert first == again != value and got[i].n_replaced == 2, value
        if kind == "address6":
            assert ipaddress.ip_address(first).version == 6
        else:
            assert re.sub(r"\d", "9", first) == re.sub(r"\d", "9", value)
    assert new["2001:db8::1"] == new["2001:0DB8:0:0:0:0:0:1"] and new["fe80::1ff:fe23:4567:890a"].startswith("fe80:")
    assert new["+49 30 12345678"].startswith("+49 ") and new["+44 (0)20 7946 0958"].startswith("+44 (0)")
    german = {re.sub(r"\D", "", new[v]).removeprefix("00") for v in ("+49 30 12345678", "+4930 12345678", "0049 30 12345678")}
    assert len(german) == 1


def test_names_are_replaced_wherever_mentioned(spark):
    # Made up for the test.
    texts = [
        "Mr Smith came. Smith left, SMITH's hat and Smith’s dog too; Smithson and a smith stayed.",
        "Señor Juan García López. García López, Juan!", "Frau von Braun, Herr J. Strauß: Braun, STRAUSS", "Smith came.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    name = re.match(r"Mr (\w+) came", got[0].text)[1]
    assert name != "Smith"
    assert got[0].text == f"Mr {name} came. {name} left, {name.upper()}'s hat and {name}’s dog too; Smithson and a smith stayed."
    given, first, second = re.match(r"Señor (\w+) (\w+) (\w+)\.", got[1].text).groups()
    assert got[1].text == f"Señor {given} {first} {second}. {first} {second}, {given}!" and not {given, first, second} & {"Juan", "García", "López"}
    braun, strauss = re.match(r"Frau von (\w+), Herr J\. (\w+):", got[2].text).groups()
    assert got[2].text.endswith(f": {braun}, {strauss.upper()}") and not {braun, strauss} & {"Braun", "Strauß"}
    assert got[3].text == texts[3] and [got[i].n_replaced for i in range(4)] == [4, 6, 4, 0]


def test_other_numbers_stay(spark):
    texts = [
        "3782 822463 10006 has a wrong check digit", "at 12:30:45 on 01.02.2026 14:30, 2026-01-01", "std::vector, Abc::add, x[1::2]",
        "1700000000000 ms, 1700000000 s", "1 234 567 890 people", "ISBN 978-3-16-148410-0",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_replaced) for r in replace_personal_data(docs, "k").collect()} == {i: (t, 0) for i, t in enumerate(texts)}


def test_titles_accounts_and_releases(spark):
    # Made up for the test, or reserved for examples.
    texts = [
        "Dr. Adams met Prof. Baker. Adams left.", "Frau Dr. Braun und Herr Prof. Dr. Klein", "Release v1.2.3.4, version 1.2.3.4",
        "IBAN DE89 3704 0044 0532 0130 00, DE89370400440532013000 and GB82 WEST 1234 5698 7654 32.", "SSN 078-05-1120, again 078-05-1120",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in replace_personal_data(docs, "k").collect()}
    adams, baker, again = re.fullmatch(r"Dr\. (\w+) met Prof\. (\w+)\. (\w+) left\.", got[0][0]).groups()
    assert adams == again != "Adams" and baker not in ("Baker", adams)
    braun, klein = re.fullmatch(r"Frau Dr\. (\w+) und Herr Prof\. Dr\. (\w+)", got[1][0]).groups()
    assert braun != "Braun" and klein != "Klein" and got[2] == (texts[2], 0)
    spaced, plain, british = re.fullmatch(r"IBAN (DE.+), (DE\d+) and (GB\d\d WEST .+)\.", got[3][0]).groups()
    assert spaced.replace(" ", "") == plain != "DE89370400440532013000" and len(plain) == 22
    assert re.fullmatch(r"GB\d\d WEST \d{4} \d{4} \d{4} \d\d", british) and "1234 5698" not in british
    one, two = re.fullmatch(r"SSN (\d{3}-\d\d-\d{4}), again (.+)", got[4][0]).groups()
    assert one == two != "078-05-1120"


def test_many_values_stay_distinct(spark):
    families = [f"N{a}{b}{c}" for a in "aeiou" for b in "bcdfghklmnprst" for c in ("a", "en", "ix", "or", "ul", "yt")] * 2
    docs = spark.createDataFrame([(i, f"Ms {n}") for i, n in enumerate(families)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    assert len(set(got.values())) == len(set(families))
    assert all(got[i] == got[i + len(families) // 2] for i in range(len(families) // 2))
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_no_kind_runs_out_of_surrogates(spark):
    # Made up for the test: more Cyrillic names than three syllables give, more hosts than half a private network, most short numbers of a code.
    names = spark.range(40_000).select(F.lit("family").alias("kind"), F.concat(F.lit("иванов"), F.translate(F.col("id").cast("string"), "0123456789", "абвгдежзик")).alias("same"))
    hosts = spark.range(40_000).select(F.lit("address"), F.concat_ws(".", F.lit("192.168"), F.floor(F.col("id") / 256).cast("string"), (F.col("id") % 256).cast("string")))
    phones = spark.range(60_000).select(F.lit("phone"), F.concat(F.lit("354+"), F.lpad(F.col("id").cast("string"), 5, "0")))
    got = choose_surrogates(names.union(hosts).union(phones), "k").cache()
    assert got.count() == got.select("surrogate").distinct().count() == 140_000
    assert got.where("surrogate = same or kind = 'address' and surrogate not like '192.168.%' or kind = 'phone' and surrogate not rlike '^354[+][0-9]{5}$'").isEmpty()
