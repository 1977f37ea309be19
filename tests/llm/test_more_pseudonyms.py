"""Bank accounts, social security numbers, long IP addresses and accented mail names (all values are invented or published examples)."""

import hashlib
import re

from starmart.llm.pseudonyms import pseudonymize

KEY = "test key"
ACCOUNTS = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "FR14 2004 1010 0505 0001 3M02 606", "BE68 5390 0754 7034"]
SOCIAL = ["123-45-6789", "899-99-9999", "001-01-0001", "665-10-0001", "667-10-0001"]
LONG_ADDRESSES = ["2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1", "2001:DB8::ff00:42:8329"]
MAILS = ["jörg.müller@example.de", "Ærø_ÿ.x@example.org"]


def hidden(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [tuple(r) for r in pseudonymize(docs, KEY, changed="n").orderBy("doc_id").select("text", "n").collect()]


def shape(text):
    text = re.sub("[à-öø-ÿ]", "é", re.sub("[À-ÖØ-Þ]", "É", text))
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def is_account(text):
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def hashed(turn, value):
    return hashlib.sha256(f"{KEY}|{turn}|{value}|{KEY}".encode()).hexdigest()


def plain_social(text):
    """The same permutation in plain Python."""
    area, group, serial = map(int, text.split("-"))
    low = 99 * 9999
    left, right = area - (2 if area > 666 else 1), (group - 1) * 9999 + serial - 1
    for turn in range(1, 9):
        left, right = right, (left + int(hashed(turn, right)[:12], 16)) % (898 if turn % 2 else low)
    area = left + 1 + (left + 1 >= 666)
    return f"{area:03}-{right // 9999 + 1:02}-{right % 9999 + 1:04}"


def test_each_kind_is_replaced_between_neighbours(spark):
    values = ACCOUNTS + SOCIAL + LONG_ADDRESSES + MAILS
    alone = hidden(spark, values)
    for old, (new, n) in zip(values, alone):
        assert n == 1 and new != old and shape(new) == shape(old)
    assert all(is_account(v) for v in ACCOUNTS + [new for new, _ in alone[: len(ACCOUNTS)]])
    beside = hidden(spark, [f"see 12 {v}, 7 more" for v in values])
    assert beside == [(f"see 12 {new}, 7 more", 1) for new, _ in alone]


def test_social_numbers_match_a_plain_permutation(spark):
    assert [new for new, _ in hidden(spark, SOCIAL)] == [plain_social(v) for v in SOCIAL]


def test_values_behind_others_are_found(spark):
    card = "4111 1111 1111 1111"
    (other, _), = hidden(spark, [card])
    account, = (new for new, _ in hidden(spark, ACCOUNTS[4:]))
    texts = [f"AB12 {card}", f"{card} 123-45-6789", f"{ACCOUNTS[4]} 123", f"{ACCOUNTS[4]} and {card}"]
    want = [f"AB12 {other}", f"{other} {plain_social('123-45-6789')}", f"{account} 123", f"{account} and {other}"]
    assert [new for new, _ in hidden(spark, texts)] == want


def test_lookalikes_stay(spark):
    texts = ["std::string", "at 12:30:45", "000-12-3456", "666-12-3456", "123-00-4567", "DE00 3704 0044 0532 01", "IN20 THEY WERE HERE", "a::b"]
    assert hidden(spark, texts) == [(t, 0) for t in texts]
