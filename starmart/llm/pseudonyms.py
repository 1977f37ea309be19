"""Format-preserving pseudonyms for personal data in texts, built from SQL functions only.

Card numbers, phone numbers, bank accounts (IBAN), social security numbers, mail addresses, IP
addresses of both kinds and dates are found by shape and checked (check digits, number ranges,
calendar).  Each valid value passes through a keyed Feistel network
that permutes the values of its own format: a card number becomes another valid card number with
the same separators, a date another date written the same way.  Equal values get equal pseudonyms
in every document, different values different ones, and whoever holds the key can invert them.

Phone numbers are international ones with a plus sign, and national ones that start with the trunk
digit 0 or are grouped like 555-123-4567.  Dates are written year first with hyphens, or with two
digits for day and month and slashes or dots between; the day comes first if the calendar allows it.
Card numbers and phone numbers are also found in a row of other numbers.  In the name of a mail
address, accented Latin letters are replaced too; letters of other scripts stay.

Defined cases: null and empty texts stay as they are, text around the values is untouched, numbers
that fail their check stay, rows are independent of each other, and all other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import free_names

#: Even, so that both halves end where they began.
ROUNDS = 8

LETTER = r"\p{L}\p{M}\p{N}_"
MAIL = rf"(?<![{LETTER}.+-])[{LETTER}.+-]++@[{LETTER}-]++(?:\.[{LETTER}-]++)++"
GROUP = "[0-9A-Fa-f]{1,4}"
SOME_GROUPS = f"(?:{GROUP}(?::{GROUP}){{0,6}})?"
LONG_ADDRESS = rf"(?<![\w:])(?=[A-Fa-f:]*\d)(?:{GROUP}(?::{GROUP}){{7}}|{SOME_GROUPS}::{SOME_GROUPS})(?![\w:])"
#: Unbroken or in groups of four; a group with no digit can only be the bank's name.
ACCOUNT = (
    r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:(?=[A-Z]*\d)[A-Z0-9]{11,30}"
    r"| [A-Z0-9]{4}(?: (?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]*\d)[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
)
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
SHORT_DATE = r"(?<![\d./])\d{2}([./])\d{2}\1\d{4}(?!\d)"
ANY_SHORT_DATE = r"(?<![\d./])\d{2}[./]\d{2}[./]\d{4}(?!\d)"
#: Printed forms of card numbers; the last one also takes in a short number behind a card.
CARDS = (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}")
PRINTED_CARD = rf"(?:{'|'.join(CARDS[:3])})(?!\d)"
#: Any other grouping, unless a printed form starts at its second group.
ODD_CARD = rf"(?!\d+[ -]{PRINTED_CARD})\d(?:[ -]?\d){{12,18}}"
#: A social security number behind a separator, which may be a hyphen.
SOCIAL_HERE = SOCIAL.removeprefix(r"(?<![\d-])")
#: The next digit of a phone number; no other value and no single digit starts behind a separator.
NEXT = rf"(?:[ ./()-]{{1,2}}(?=\d\d)(?!{ADDRESS}|{ISO_DATE}|{ANY_SHORT_DATE}|{PRINTED_CARD}|{SOCIAL_HERE}))?\d"
TEN_DIGITS = r"\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"
PHONE = rf"\+\d{{1,3}}[ .-]?{TEN_DIGITS}(?!\d)|\+[1-9]\d{{0,2}}[ ./()-]{{0,2}}\d(?:{NEXT}){{6,11}}(?!\d)"
NATIONAL = (
    r"(?<![\w.+/-])(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    rf"|\(?0[1-9](?:{NEXT}){{7,9}})(?!\d)"
)
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: A row of numbers with 13 digits or more, up to the next value of another kind.
NUMBERS = rf"(?<![\d.-])(?=\d(?:[ -]?\d){{12}})\d++(?:[ -](?!{ADDRESS}|{ISO_DATE}|{ANY_SHORT_DATE}|{SOCIAL_HERE})\d++)*+"
FOUND = "|".join([MAIL, LONG_ADDRESS, ACCOUNT, SOCIAL, PHONE, ADDRESS, ISO_DATE, ANY_SHORT_DATE, NATIONAL, NUMBERS])
#: Text without these cannot hold a value.
HINT = r"[0-9]{2}|@|::"

#: Days that dates are permuted among, from 1900-01-01 to 2099-11-12, as a product of two numbers.
FIRST_DAY, DAYS = "1900-01-01", (250, 292)
#: Turns after which a permuted date has surely met a day after the twelfth.
MOST_TURNS = 60
PLAIN = (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26))
ACCENTED = (("à", "ö", 23), ("ø", "ÿ", 8), ("À", "Ö", 23), ("Ø", "Þ", 7))
HEXADECIMAL = (("0", "9", 10), ("a", "f", 6), ("A", "F", 6))


def keyed_hash(key: str, turn: Column, value: Column) -> Column:
    """64 hexadecimal digits that depend on key, round and value."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value, F.lit(key)), 256)


def feistel(left: Column, right: Column, change: Callable[[Column, Column, Column], Column]) -> Column:
    """Run the rounds: each changes one half depending on the other, then swaps them."""
    start = F.struct(left.alias("left"), right.alias("right"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, turn: F.struct(s["right"].alias("left"), change(s["left"], turn, s["right"]).alias("right")),
    )


def permuted_text(value: Column, key: str, classes: tuple = PLAIN) -> Column:
    """Permute each character of a class, such as digits or capital letters, within it; the rest stays."""

    def shifted(half: Column, turn: Column, other: Column) -> Column:
        digest = keyed_hash(key, turn, other)

        def move(char: Column, i: Column) -> Column:
            by = F.conv(F.substr(digest, F.pmod(i * 3, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int")
            moved = char
            for first, last, n in classes:
                inside = F.char(F.pmod(F.ascii(char) - ord(first) + by, F.lit(n)) + ord(first))
                moved = F.when(char.between(first, last), inside).otherwise(moved)
            return moved

        return F.array_join(F.transform(F.split(half, ""), move), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    done = feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1), shifted)
    return F.concat(done["left"], done["right"])


def permuted_number(value: Column, high: int, low: int, key: str) -> Column:
    """Permute the whole numbers from 0 to ``high * low - 1``."""
    size = lambda turn: F.when(turn % 2 == 1, F.lit(high)).otherwise(F.lit(low)).cast("long")

    def shifted(half: Column, turn: Column, other: Column) -> Column:
        by = F.conv(F.substr(keyed_hash(key, turn, other.cast("string")), F.lit(1), F.lit(12)), 16, 10).cast("long")
        return F.pmod(half + by, size(turn))

    value = value.cast("long")
    done = feistel(F.floor(value / low).cast("long"), F.pmod(value, F.lit(low)).cast("long"), shifted)
    return done["left"] * low + done["right"]


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the Luhn rule; ``doubled`` is 0 or 1 for the parity, from the right, of doubled digits."""
    chars = F.transform(F.split(F.reverse(digits), ""), lambda c: F.ascii(c) - 48)
    weighed = F.transform(chars, lambda d, i: F.when(i % 2 == doubled, F.pmod(d * 2, F.lit(10)) + F.floor(d / 5).cast("int")).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d)


def card_pseudonym(value: Column, key: str) -> Column:
    body = permuted_text(F.substr(value, F.lit(1), F.length(value) - 1), key)
    check = F.pmod(-luhn_sum(F.regexp_replace(body, "[^0-9]", ""), 0), F.lit(10))
    return F.concat(body, check.cast("string"))


def numbers_pseudonym(value: Column, key: str) -> Column:
    """A row of numbers with its cards and phone numbers replaced, as ``text``, and how many changed, as ``n``.

    Every number may start a card or phone number.  Odd groupings of cards are looked for only at
    the start and behind a value, since many rows of numbers pass the Luhn check somewhere.
    """
    parts = F.regexp_extract_all(value, F.lit(r"[0-9]+[ -]?"), 0)

    def step(s: Column, i: Column) -> Column:
        rest = F.array_join(F.slice(parts, i + 1, F.lit(19)), "")
        first = lambda form: F.regexp_extract(rest, rf"^(?:{form})(?!\d)", 0)
        odd = F.when(s["fresh"], first(ODD_CARD)).otherwise("")
        is_card = lambda c: (c != "") & (luhn_sum(F.regexp_replace(c, "[^0-9]", ""), 1) % 10 == 0)
        card = F.get(F.filter(F.array(*map(first, CARDS), odd), is_card), F.lit(0))
        options = F.array(F.struct(card.alias("old"), F.lit(True).alias("card")), F.struct(first(NATIONAL).alias("old"), F.lit(False).alias("card")))
        found = F.filter(options, lambda o: o["old"] != "")

        def replaced(o: Column) -> Column:
            new = F.when(o["card"], card_pseudonym(o["old"], key)).otherwise(permuted_text(o["old"], key))
            groups = F.size(F.split(o["old"], "[ -]"))
            mark = F.regexp_extract(F.get(parts, i + groups - 1), "[ -]?$", 0)
            return F.struct(
                F.concat(s["text"], new, mark).alias("text"), (s["n"] + (new != o["old"]).cast("int")).alias("n"),
                (i + groups).alias("next"), F.lit(True).alias("fresh"),
            )

        kept = F.struct(F.concat(s["text"], F.get(parts, i)).alias("text"), s["n"].alias("n"), (i + 1).alias("next"), F.lit(False).alias("fresh"))
        return F.when(i < s["next"], s).otherwise(F.coalesce(F.get(F.transform(found, replaced), F.lit(0)), kept))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"), F.lit(0).alias("next"), F.lit(True).alias("fresh"))
    return F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1), start, step, lambda s: F.struct(s["text"].alias("text"), s["n"].alias("n")))


def address_pseudonym(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    new = permuted_number(number, 1 << 16, 1 << 16, key)
    octet = lambda shift: F.shiftright(new, shift).bitwiseAND(255).cast("string")
    return F.when(F.array_max(parts) <= 255, F.concat_ws(".", *map(octet, (24, 16, 8, 0)))).otherwise(value)


def date_pseudonym(value: Column, year_at: int, month_at: int, day_at: int, written: Callable[[Column], Column], key: str, least_day: int = 1) -> Column:
    """The date's pseudonym, or null if it is none; days from ``least_day`` on are permuted among themselves."""
    part = lambda at, n: F.substr(value, F.lit(at), F.lit(n)).cast("int")
    year, month, day = part(year_at, 4), part(month_at, 2), part(day_at, 2)
    first = F.make_date(year, F.greatest(F.lit(1), F.least(month, F.lit(12))), F.lit(1))
    since = F.date_diff(first, F.lit(FIRST_DAY).cast("date")) + day - 1
    valid = month.between(1, 12) & (day >= least_day) & (day <= F.dayofmonth(F.last_day(first))) & since.between(0, DAYS[0] * DAYS[1] - 1)
    date_of = lambda n: F.date_add(F.lit(FIRST_DAY).cast("date"), n.cast("int"))
    new = permuted_number(since, *DAYS, key)
    if least_day > 1:  # permute again until the day is late enough, which keeps the mapping one to one
        again = lambda n, _: F.when(F.dayofmonth(date_of(n)) >= least_day, n).otherwise(permuted_number(n, *DAYS, key))
        new = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_TURNS)), new, again)
    return F.when(valid, written(date_of(new)))


def account_check(country: Column, rest: Column) -> Column:
    """The two check digits of a bank account number, which make it 1 modulo 97 when letters count from 10."""
    digits = F.transform(F.split(F.concat(F.regexp_replace(rest, " ", ""), country), ""), lambda c: F.conv(c, 36, 10).cast("int"))
    left = F.aggregate(digits, F.lit(0), lambda r, d: F.pmod(r * F.when(d > 9, 100).otherwise(10) + d, F.lit(97)))
    return F.lpad((98 - F.pmod(left * 100, F.lit(97))).cast("string"), 2, "0")


def account_pseudonym(value: Column, key: str) -> Column:
    """What to write for the bank account number that ``value`` starts with, as ``text``, and how much of it that was, as ``size``.

    A group behind the number may look like its last one.  Without a valid number only the four
    characters in front are passed over, since a card number can follow them.
    """
    country, rest = (lambda v: F.substr(v, F.lit(1), F.lit(2))), (lambda v: F.substr(v, F.lit(5)))
    valid = F.filter(
        F.array(value, F.regexp_replace(value, " [A-Z0-9]+$", "")), lambda v: account_check(country(v), rest(v)) == F.substr(v, F.lit(3), F.lit(2))
    )

    def replaced(v: Column) -> Column:
        made = F.get(F.transform(F.array(permuted_text(rest(v), key)), lambda new: F.concat(country(v), account_check(country(v), new), new)), F.lit(0))
        return F.struct(made.alias("text"), F.length(v).alias("size"))

    front = F.regexp_extract(value, "^.{4} ?", 0)
    return F.coalesce(F.get(F.transform(valid, replaced), F.lit(0)), F.struct(front.alias("text"), F.length(front).alias("size")))


def social_pseudonym(value: Column, key: str) -> Column:
    """Another valid social security number: areas 001 to 899 but 666, groups from 01, serial numbers from 0001."""
    part = lambda at, n: F.substr(value, F.lit(at), F.lit(n)).cast("long")
    area, low = part(1, 3), 99 * 9999
    number = (area - F.when(area > 666, 2).otherwise(1)) * low + (part(5, 2) - 1) * 9999 + part(8, 4) - 1
    new = permuted_number(number, 898, low, key)
    area = F.floor(new / low) + 1
    return F.format_string("%03d-%02d-%04d", F.when(area >= 666, area + 1).otherwise(area), F.floor(F.pmod(new, F.lit(low)) / 9999) + 1, F.pmod(F.pmod(new, F.lit(low)), F.lit(9999)) + 1)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of what was found by shape, or the same text if it fails its check, and how many values changed."""
    front = F.when(value.rlike(f"^(?:{ACCOUNT})$"), account_pseudonym(value, key))

    def joined(front: Column) -> Column:
        size = F.coalesce(front["size"], F.lit(0))
        behind = F.get(F.transform(F.array(F.substr(value, size + 1)), lambda v: other_pseudonym(v, key)), F.lit(0))
        changed = F.coalesce((front["text"] != F.substr(value, F.lit(1), size)).cast("int"), F.lit(0))
        return F.struct(F.concat(F.coalesce(front["text"], F.lit("")), behind["text"]).alias("text"), (changed + behind["n"]).alias("n"))

    return F.get(F.transform(F.array(front), joined), F.lit(0))


def other_pseudonym(value: Column, key: str) -> Column:
    """The same for all but bank accounts."""
    at = F.instr(value, "@")
    mail = F.concat(permuted_text(F.substr(value, F.lit(1), at - 1), key, PLAIN + ACCENTED), F.substr(value, at))
    before_ten = F.length(F.regexp_extract(value, rf"^(.*?){TEN_DIGITS}$", 1))
    code = F.when(before_ten > 0, before_ten).otherwise(F.length(F.regexp_extract(value, COUNTRY, 0)))
    phone = F.concat(F.substr(value, F.lit(1), code), permuted_text(F.substr(value, code + 1), key))
    iso = date_pseudonym(value, 1, 6, 9, lambda d: F.date_format(d, "yyyy-MM-dd"), key)
    mark = F.substr(value, F.lit(3), F.lit(1))
    short = lambda *order: lambda d: F.concat_ws("", F.date_format(d, order[0]), mark, F.date_format(d, order[1]), mark, F.date_format(d, "yyyy"))
    day_first = date_pseudonym(value, 7, 4, 1, short("dd", "MM"), key)
    month_first = date_pseudonym(value, 7, 1, 4, short("MM", "dd"), key, least_day=13)
    new = (
        F.when(at > 0, mail).when(value.startswith("+"), phone)
        .when(value.rlike(f"^{SOCIAL}$"), social_pseudonym(value, key)).when(value.rlike(f"^{LONG_ADDRESS}$"), permuted_text(value, key, HEXADECIMAL))
        .when(value.rlike(f"^{ISO_DATE}$"), iso).when(value.rlike(f"^{SHORT_DATE}$"), F.coalesce(day_first, month_first))
        .when(value.rlike(f"^{ADDRESS}$"), address_pseudonym(value, key)).when(value.rlike(f"^(?:{NATIONAL})$"), permuted_text(value, key))
    )
    one = F.get(F.transform(F.array(F.coalesce(new, value)), lambda t: F.struct(t.alias("text"), (t != value).cast("int").alias("n"))), F.lit(0))
    return F.when(value.rlike(f"^{NUMBERS}$") & ~value.rlike(f"^(?:{ISO_DATE}|{NATIONAL})$"), numbers_pseudonym(value, key)).otherwise(one)


def pseudonymize(docs: DataFrame, key: str, text: str = "text", changed: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``changed`` names a column for how many values were."""
    value = F.col(f"`{text}`")
    values, news = free_names(docs, "_found", "_new")
    found = F.when(value.rlike(HINT), F.regexp_extract_all(value, F.lit(FOUND), 0)).otherwise(F.array().cast("array<string>"))
    steps = docs.withColumn(values, found).withColumn(
        news, F.when(F.size(values) > 0, F.transform(values, lambda v: pseudonym(v, key)))
    )
    around = F.split(value, FOUND, -1)
    joined = F.array_join(F.transform(around, lambda part, i: F.concat(part, F.coalesce(F.get(news, i)["text"], F.lit("")))), "")
    steps = steps.withColumn(text, F.when(F.size(values) > 0, joined).otherwise(value))
    if changed:
        steps = steps.withColumn(changed, F.coalesce(F.aggregate(news, F.lit(0), lambda n, v: n + v["n"]), F.lit(0)))
    return steps.drop(values, news)
