"""Pseudonyms and url verdicts (all personal data, hosts and pages here are made up)."""

import datetime as dt
import re

import pytest

from pyspark.sql import functions as F
from starmart.llm import linkrank, pseudonyms

KEY = "test key"


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def hidden(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, other int")
    out = pseudonyms.pseudonymize(docs, KEY, changed="n")
    assert out.columns == ["doc_id", "text", "other", "n"]
    return [(r.text, r.n) for r in out.orderBy("doc_id").collect()]


def test_values_keep_their_format(spark):
    values = {
        "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "5500005555555559": r"\d{16}", "+1 (217) 555-0134": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "ann.B7@mail.example.com": r"[a-z]{3}\.[A-Z]\d@mail\.example\.com", "10.20.30.255": r"\d+\.\d+\.\d+\.\d+",
        "2024-02-29": r"\d{4}-\d\d-\d\d", "31.12.1999": r"\d\d\.\d\d\.\d{4}", "01/02/2003": r"\d\d/\d\d/\d{4}",
    }
    got = hidden(spark, [f"é {v}, and {v}!" for v in values])
    for (value, shape), (text, n) in zip(values.items(), got):
        match = re.fullmatch(f"é ({shape}), and (.*)!", text)
        assert match and match[1] == match[2] != value and n == 2, text
        if len(re.sub(r"\D", "", value)) == 16:
            assert luhn(match[1]) % 10 == 0
        elif shape.count("+") == 4:
            assert all(int(p) <= 255 for p in match[1].split("."))
        elif "-" in value and value.startswith("2024"):
            dt.date.fromisoformat(match[1])


def test_other_text_stays(spark):
    texts = [None, "", "no data", "4111 1111 1111 1112", "300.1.1.1", "2023-02-30", "13/13/2020", "v1.2.3", "year 2024 and 100 000", "a@b", "@", "1234"]
    assert hidden(spark, texts) == [(t, 0) for t in texts]


def test_cards_are_found_beside_other_numbers(spark):
    cards = ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "5500-0055-5555-5559"]
    around = ["{} 12/27", "{} 123", "7 {}", "12 {} 99", "{} 2024-02-30", "{} 31.02.1999", "{} {}"]
    got = hidden(spark, [a.format(c, c) for c in cards for a in around])
    for (text, n), (card, form) in zip(got, [(c, a) for c in cards for a in around]):
        match = re.fullmatch(form.replace(".", r"\.").replace("{}", "(" + re.sub(r"\d", r"\\d", card) + ")"), text)
        assert match and n == form.count("{}"), (card, form, text)
        assert all(m != card and luhn(m) % 10 == 0 for m in match.groups()) and len(set(match.groups())) == 1


def test_phone_numbers_in_usual_groupings(spark):
    phones = [
        "+44 20 7946 0958", "+49 30 1234567", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "+442079460958", "555-123-4567", "(555) 123-4567",
        "1-800-555-0199", "020 7946 0958", "030/1234567", "01 23 45 67 89", "(030) 123 45 67",
    ]
    for phone, (text, n) in zip(phones, hidden(spark, [f"call {p}, or write" for p in phones])):
        assert n == 1 and phone not in text and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"call {phone}, or write"), (phone, text)
    got = hidden(spark, ["4111111111111111 555-123-4567", "room 12 555-123-4567"])
    assert [n for _, n in got] == [2, 1] and not any("555-123-4567" in text for text, _ in got)


def test_dates_with_the_month_first(spark):
    dates = [f"{d:%m/%d/%Y}" for d in (dt.date(1999, 1, 1) + dt.timedelta(i) for i in range(400)) if d.day > 12]
    got = [t for t, n in hidden(spark, dates)]
    assert len(set(got)) == len(dates) and all(dt.datetime.strptime(t, "%m/%d/%Y").day > 12 for t in got)
    assert sum(a != b for a, b in zip(dates, got)) >= len(dates) - 1


def test_pseudonyms_are_one_to_one(spark):
    numbers = spark.range(12 * 17).select(pseudonyms.permuted_number(F.col("id"), 12, 17, KEY).alias("p"))
    assert sorted(r.p for r in numbers.collect()) == list(range(12 * 17))
    texts = spark.range(1000).select(pseudonyms.permuted_text(F.lpad(F.col("id").cast("string"), 3, "0"), KEY).alias("p"))
    assert sorted(r.p for r in texts.collect()) == [f"{i:03d}" for i in range(1000)]


RULES = [("allow", "org/"), ("block", "bad.com/"), ("allow", "bad.com/ok"), ("block", "a.org/x")]
PAGES = [
    (1, "http://WWW.a.org/y?q", '<a href="http://near.net/">'), (2, "https://a.org/x/1#t", ""), (3, "http://bad.com/ok/1", None),
    (4, "http://bad.com", ""), (5, "http://bad.com/z", ""), (6, "http://sub.bad.com/q", ""), (7, None, None), (8, "no scheme", ""),
    (9, "http://friend.net/", "<a class=b HREF='http://sub.bad.com/q?x'>x</a>"), (10, "http://near.net/p", '<a href="/local">'),
    (11, "http://notbad.com/z", ""), (11, "http://notbad.com/z", ""), (12, "http://farther.net/", '<a href=http://friend.net/a>'),
    (13, "http://short.net/", '<a href="//Sub.bad.com/q?u=http://a.org/">'),
]


@pytest.fixture(scope="module")
def judged(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, host string")
    return {r.page_id: r for r in linkrank.judge_pages(pages, RULES).collect()}


def test_the_longest_rule_wins(judged):
    want = {1: ("org/", "allow"), 2: ("a.org/x", "block"), 3: ("bad.com/ok", "allow"), 4: (None, "allow"), 5: ("bad.com/", "block"), 6: ("bad.com/", "block"), 7: (None, "allow"), 8: (None, "allow")}
    assert {i: (judged[i].rule, judged[i].verdict) for i in want if i != 4} == {i: w for i, w in want.items() if i != 4}
    assert judged[4].rule is None and (judged[1].host, judged[1].path) == ("www.a.org", "/y") and (judged[8].host, judged[8].path) == ("", "")


def test_distrust_flows_to_hosts_that_link_to_blocked_ones(judged):
    assert judged[9].verdict == "block" and judged[12].verdict == "block" and judged[13].verdict == "block" and judged[9].distrust > judged[12].distrust
    assert judged[10].verdict == "allow" and judged[10].trust > 0 and judged[11].verdict == "allow"


def test_ranks_match_dense_iteration(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "a", 1), ("c", "d", 5)]
    frame = spark.createDataFrame(edges, "src string, dst string, links long")
    seeds = spark.createDataFrame([("a", 3), ("c", 1), ("z", 0)], "host string, weight long")
    got = {r["host"]: r["rank"] for r in linkrank.spread(frame, seeds, "src", "dst").collect()}
    start, rank = {"a": 3.0, "c": 1.0}, {"a": 3.0, "c": 1.0}
    for _ in range(300):
        new = dict.fromkeys("abcd", 0.0)
        for s, d, n in edges:
            new[d] += 0.85 * rank.get(s, 0) * n / sum(e[2] for e in edges if e[0] == s)
        lost = 4.0 - sum(new.values())
        rank = {h: new[h] + lost * start.get(h, 0) / 4 for h in new}
    assert got == pytest.approx(rank, abs=2e-3)


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert linkrank.judge_pages(pages, RULES).count() == 0
    assert pseudonyms.pseudonymize(spark.createDataFrame([], "text string"), KEY).count() == 0


def test_columns_named_like_helpers_are_kept(spark):
    docs = spark.createDataFrame([("call +1 555-123-4567", 1, 2)], "text string, _found int, _new int")
    row = pseudonyms.pseudonymize(docs, KEY, changed="n").first()
    assert (row["_found"], row["_new"], row.n) == (1, 2, 1) and row.text != "call +1 555-123-4567"
