"""Replace personal data in text by format-preserving pseudonyms.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates
are found by pattern, checked for validity, and moved to another valid value of
the same format by a keyed Feistel permutation.  Local parts of e-mail addresses
and secrets (access keys, passwords, tokens) are permuted character by character
within their letter case or digits.  A permutation gives equal values equal
pseudonyms in all documents, never merges different ones, and whoever holds the
key can reverse it.  Everything runs as Spark expressions.

Numbers that only look alike (a wrong card check digit, an impossible date or
octet) stay as they are.  Odd input: null text stays null; text without personal
data comes back unchanged.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import read_table

KEY_CONF = "spark.blotter.pseudonyms.key"
EXAMPLE_KEY = "example key, replace it"
ROUNDS = 8

_EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
_ACCESS_KEY = r"A[KS]IA(?=[A-Z]*[0-9])[A-Z0-9]{16}(?!\w)"
_NAMED_SECRET = r"""(?i:password|passwd|secret|token|api_key) ?[=:] ?["']?(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{8,128}"""
_IPV4 = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d)"
_DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?:(?=T\d)|(?![\w/-]))"
_SOCIAL_SECURITY = r"\d{3}-\d{2}-\d{4}(?![\w-])"
_CARD = r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)|3\d{3}[ -]?\d{6}[ -]?\d{5}(?!\w)"
_PHONE = r"(?:\+?\d{1,3}[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"

_NUMBERS = "|".join((_IPV4, _DATE, _SOCIAL_SECURITY, _CARD, _PHONE))
# A match begins where no word goes on; the first character then decides what is tried.
PERSONAL_DATA = (
    rf"(?<!\w)(?:(?=[0-9+(])(?:{_NUMBERS})|(?=[A-Za-z0-9._%+-])(?:{_EMAIL}|{_ACCESS_KEY}|{_NAMED_SECRET}))"
)


def _rounds(reverse: bool) -> Column:
    numbers = range(ROUNDS, 0, -1) if reverse else range(1, ROUNDS + 1)
    return F.array(*[F.lit(i) for i in numbers])


def permuted_pair(
    left: Column, right: Column, n_left: int | Column, n_right: int | Column, key: str, purpose: str, reverse: bool = False
) -> Column:
    """Keyed permutation of all pairs below (n_left, n_right), as struct(left, right).

    Feistel rounds by turns add a keyed hash of one side to the other, modulo
    that side's range, so no value leaves the range and none is hit twice.
    """
    sign = -1 if reverse else 1

    def turn(state: Column, i: Column) -> Column:
        def moved(side: str, other: str, n: int | Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(purpose), i, state[other]), 256)
            drawn = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % n
            return F.pmod(state[side] + sign * drawn, F.lit(n)).cast("long")

        odd = i % 2 == 1
        return F.struct(
            F.when(odd, moved("left", "right", n_left)).otherwise(state["left"]).alias("left"),
            F.when(odd, state["right"]).otherwise(moved("right", "left", n_right)).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(_rounds(reverse), start, turn)


def permuted_characters(value: Column, key: str, purpose: str, reverse: bool = False) -> Column:
    """Keyed permutation of strings that keeps length, letter case, digits and signs in place."""
    sign = -1 if reverse else 1
    half = F.floor(F.length(value) / 2).cast("int")

    def shifted(text: Column, other: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(purpose), i, other), 512)

        def one(at: Column) -> Column:
            character = F.substring(text, at, F.lit(1))
            code = F.ascii(character)
            drawn = F.conv(F.substring(digest, (at - 1) % 30 * 4 + 1, F.lit(4)), 16, 10).cast("int")
            move = lambda first, n: F.char(F.lit(first) + F.pmod(code - first + sign * (drawn % n), F.lit(n)))
            return (
                F.when(code.between(48, 57), move(48, 10)).when(code.between(97, 122), move(97, 26))
                .when(code.between(65, 90), move(65, 26)).otherwise(character)
            )

        at_least_one = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(
            F.array().cast("array<int>"))
        return F.array_join(F.transform(at_least_one, one), "")

    def turn(state: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, shifted(state["left"], state["right"], i)).otherwise(state["left"]).alias("left"),
            F.when(odd, state["right"]).otherwise(shifted(state["right"], state["left"], i)).alias("right"),
        )

    start = F.struct(F.substring(value, F.lit(1), half).alias("left"),
                     F.substring(value, half + 1, F.length(value)).alias("right"))
    return F.aggregate(_rounds(reverse), start, turn, lambda s: F.concat(s["left"], s["right"]))


def _check_sum(digits: Column, doubled_from_right: int) -> Column:
    """Luhn sum; ``doubled_from_right`` is 1 with the check digit included, 0 without it."""
    n = F.length(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((n - at) % 2 == doubled_from_right, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)


def card_pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """First digit, length and separators stay; the check digit is made to fit again."""
    digits = F.regexp_replace(value, "[ -]", "")
    last = F.length(value)
    body = F.concat(F.substring(value, 1, 1),
                    permuted_characters(F.substring(value, F.lit(2), last - 2), key, "card", reverse))
    check = (10 - _check_sum(F.regexp_replace(body, "[ -]", ""), 0) % 10) % 10
    valid = F.length(digits).between(13, 19) & (_check_sum(digits, 1) % 10 == 0)
    return F.when(valid, F.concat(body, check.cast("string"))).otherwise(value)


def phone_pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """Country code and punctuation stay; area code and exchange each stay below 200 or in 200 to 999."""
    layout = r"^(.*?)(\d{3})(\D{1,2})(\d{3})(\D)(\d{4})$"
    part = lambda i: F.regexp_extract(value, layout, i)
    area, exchange, line = (part(i).cast("long") for i in (2, 4, 6))
    first = lambda code: F.when(code >= 200, 200).otherwise(0)
    codes = lambda code: F.when(code >= 200, 800).otherwise(200)
    moved = permuted_pair(
        area - first(area), (exchange - first(exchange)) * 10_000 + line,
        codes(area), codes(exchange) * 10_000, key, "phone", reverse)
    build = lambda m: F.concat(
        part(1), F.lpad((m["left"] + first(area)).cast("string"), 3, "0"), part(3),
        F.lpad((F.floor(m["right"] / 10_000) + first(exchange)).cast("string"), 3, "0"), part(5),
        F.lpad((m["right"] % 10_000).cast("string"), 4, "0"))
    return F.when(value.rlike(layout), _let(moved, build)).otherwise(value)


def social_security_pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = area - 1 - F.when(area > 666, 1).otherwise(0)
    moved = permuted_pair(number * 99 + group - 1, serial - 1, 898 * 99, 9_999, key, "ssn", reverse)

    def build(m: Column) -> Column:
        new = F.floor(m["left"] / 99) + 1
        return F.concat_ws(
            "-", F.lpad((new + F.when(new >= 666, 1).otherwise(0)).cast("string"), 3, "0"),
            F.lpad((m["left"] % 99 + 1).cast("string"), 2, "0"), F.lpad((m["right"] + 1).cast("string"), 4, "0"))

    return F.when(valid, _let(moved, build)).otherwise(value)


def ipv4_pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    octets = [F.split(value, r"\.")[i].cast("long") for i in range(4)]
    valid = F.greatest(*octets) <= 255
    moved = permuted_pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 1 << 16, 1 << 16, key, "ip", reverse)
    build = lambda m: F.concat_ws(".", *[
        part.cast("string") for side in ("left", "right") for part in (F.floor(m[side] / 256), m[side] % 256)])
    return F.when(valid, _let(moved, build)).otherwise(value)


# A date moves within its own hundred years: (first day, last day, factors of the number of days).
_CENTURIES = (("1901-01-01", "2000-12-31", 75, 487), ("2001-01-01", "2100-12-31", 92, 397))


def date_pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """Valid dates of 1901 to 2100: year-month-day, month/day/year or day.month.year."""
    result = value
    for form, layout in (("yyyy-MM-dd", r"^\d{4}-"), ("MM/dd/yyyy", "/"), ("dd.MM.yyyy", r"\.")):
        day = F.to_date(F.try_to_timestamp(F.when(value.rlike(layout), value), F.lit(form)))
        for first, last, a, b in _CENTURIES:
            number = F.datediff(day, F.lit(first).cast("date"))
            moved = permuted_pair(F.floor(number / b), number % b, a, b, key, first, reverse)
            number = _let(moved, lambda m: m["left"] * b + m["right"]).cast("int")
            new = F.date_format(F.date_add(F.lit(first).cast("date"), number), form)
            result = F.when(day.between(first, last), new).otherwise(result)
    return result


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """The pseudonym of one match of PERSONAL_DATA."""
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    secret = F.regexp_extract(value, r"[A-Za-z0-9+/_-]+$", 0)
    label = F.substring(value, F.lit(1), F.length(value) - F.length(secret))
    return (
        F.when(value.contains("@"), F.concat(permuted_characters(name, key, "mail", reverse), F.lit("@"), domain))
        .when(is_a(_ACCESS_KEY), F.concat(
            F.substring(value, 1, 4), permuted_characters(F.substring(value, 5, 16), key, "access", reverse)))
        .when(is_a(_NAMED_SECRET), F.concat(label, permuted_characters(secret, key, "secret", reverse)))
        .when(is_a(_IPV4), ipv4_pseudonym(value, key, reverse))
        .when(is_a(_DATE), date_pseudonym(value, key, reverse))
        .when(is_a(_SOCIAL_SECURITY), social_security_pseudonym(value, key, reverse))
        .when(is_a(_CARD), card_pseudonym(value, key, reverse))
        .otherwise(phone_pseudonym(value, key, reverse))
    )


def pseudonymised(text: Column, key: str, reverse: bool = False) -> Column:
    """``text`` with every piece of personal data replaced."""
    found = F.regexp_extract_all(text, F.lit(PERSONAL_DATA), F.lit(0))
    replaced = F.transform(found, lambda v: pseudonym(v, key, reverse))
    between = F.split(text, PERSONAL_DATA, -1)
    joined = _let(
        F.struct(between.alias("between"), replaced.alias("replaced")),
        lambda s: F.array_join(
            F.transform(s["between"], lambda piece, i: F.concat(piece, F.coalesce(F.get(s["replaced"], i), F.lit("")))), ""),
    )
    # All patterns need a digit or an @; texts without either skip them.
    return F.when(text.rlike("[0-9@]"), joined).otherwise(text)


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """The documents, all columns, with personal data in ``text`` replaced."""
    return docs.withColumn("text", pseudonymised(F.col("text"), key))


def session_key(spark: SparkSession) -> str:
    """The secret key from the session's settings; an example key, with a warning, where none is set."""
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        warnings.warn(f"{KEY_CONF} is not set: anyone can reverse pseudonyms made with the example key")
    return key or EXAMPLE_KEY


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, session_key(spark))
