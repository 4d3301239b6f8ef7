"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, dates, IP addresses, e-mail
names and credentials are found by pattern and checked: a card number needs its
check digit, a date must exist. What passes is replaced by another value of the same
form, through a keyed Feistel permutation: one half is shifted by a hash of the key
and the other half, then the halves swap roles. So equal values get equal
pseudonyms in all documents, different values different ones, and nobody can link
them to the originals without the key. All else in a text stays as it is.

Everything runs as built-in column expressions. Null texts stay null, empty ones
empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

from urbanair.llm.expressions import bind

ROUNDS = 6
_BEFORE, _AFTER = r"(?<![\p{L}\p{N}_.+-])", r"(?![\p{L}\p{N}_]|[.-]\d)"
# What each kind looks like. Matches are found from left to right, earlier kinds first.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i)(?<=\b(?:token|secret|password|passwd|api_key|apikey)\s{0,2}[=:]\s{0,2}[\"']?)[A-Za-z0-9+/_-]{16,}",
    "address": _BEFORE + r"\d{1,3}(?:\.\d{1,3}){3}" + _AFTER,
    "date": _BEFORE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})" + _AFTER,
    "social": _BEFORE + r"\d{3}-\d{2}-\d{4}" + _AFTER,
    "card": _BEFORE + r"(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})" + _AFTER,
    "phone": r"(?<![\p{L}\p{N}_.-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})" + _AFTER,
}
# Secrets follow = or :, every other kind has a digit or an @ sign, so texts without these need no search.
_CANDIDATE = "[0-9@=:]"
# Dates from 1900-01-01 up to 2099-08-04 are _DAYS * _DAYS days.
_FIRST_DAY, _DAYS = "1900-01-01", 270


def _hashed(key: str, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), value.cast("string")), 256)


def _drawn(hashed: Column, at: Column | int, digits: int = 2) -> Column:
    """Number from ``digits`` hexadecimal digits of a hash."""
    return F.conv(F.substring(hashed, F.lit(at) if isinstance(at, int) else at, F.lit(digits)), 16, 10).cast("long")


def permute_number(value: Column, left_size: int, right_size: int, key: str) -> Column:
    """Keyed permutation of the numbers from 0 to left_size * right_size - 1."""

    def turn(halves: Column, step: Column) -> Column:
        left = F.pmod(halves["left"] + _drawn(_hashed(key, step, halves["right"]), 1, 12), F.lit(left_size))
        return bind(left, lambda new: F.struct(new.alias("left"), F.pmod(
            halves["right"] + _drawn(_hashed(key, -step - 1, new), 1, 12), F.lit(right_size)).alias("right")))

    start = F.struct(F.floor(value / right_size).cast("long").alias("left"), F.pmod(value, F.lit(right_size)).cast("long").alias("right"))
    steps = F.array(*(F.lit(step).cast("long") for step in range(ROUNDS // 2)))
    return F.aggregate(steps, start, turn, lambda halves: halves["left"] * right_size + halves["right"])


def permute_characters(value: Column, key: str, hexadecimal: bool = False) -> Column:
    """Keyed permutation of ASCII letters and digits, each within its class; all else stays.

    Characters at even and odd places are the two halves. With ``hexadecimal``, the
    classes are those of hexadecimal digits.
    """
    letters = 6 if hexadecimal else 26

    def moved(code: Column, by: Column) -> Column:
        found = F.when(code.between(48, 57), 48 + F.pmod(code - 48 + by, F.lit(10)))
        for first in (65, 97):
            found = found.when(code.between(first, first + letters - 1), first + F.pmod(code - first + by, F.lit(letters)))
        return found.otherwise(code)

    def turn(codes: Column, step: Column) -> Column:
        other = F.array_join(F.filter(codes, lambda _, i: i % 2 != step % 2).cast("array<string>"), ",")
        return bind(_hashed(key, step, other), lambda hashed: F.transform(codes, lambda code, i: F.when(
            i % 2 == step % 2, moved(code, _drawn(hashed, 1 + F.pmod(i, F.lit(60)), 4))).otherwise(code)))

    codes = F.transform(F.sequence(F.lit(1), F.length(value)), lambda at: F.ascii(F.substring(value, at, F.lit(1))).cast("long"))
    steps = F.array(*(F.lit(step).cast("long") for step in range(ROUNDS)))
    # Characters beyond ASCII keep their place: they are taken from the value itself.
    back = bind(F.aggregate(steps, codes, turn), lambda done: F.array_join(
        F.transform(done, lambda code, i: F.when(code < 128, F.chr(code)).otherwise(F.substring(value, i + 1, F.lit(1)))), ""))
    return F.when(F.length(value) > 0, back).otherwise(value)


def _with_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order."""
    places = F.sequence(F.lit(1), F.length(form))
    rank = lambda at: F.length(F.regexp_replace(F.substring(form, F.lit(1), at), "[^0-9]", ""))
    return F.array_join(F.transform(places, lambda at: F.when(
        F.substring(form, at, F.lit(1)).rlike("[0-9]"), F.substring(digits, rank(at), F.lit(1))).otherwise(F.substring(form, at, F.lit(1)))), "")


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits from the right, every second one doubled (9 less if above 9)."""
    def part(at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at + 1, F.lit(1)).cast("int")
        return F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), part), F.lit(0), lambda done, value: done + value)


def _card(found: Column, key: str) -> Column:
    def replaced(digits: Column) -> Column:
        body = permute_characters(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        return F.when(luhn_sum(digits) % 10 == 0, bind(body, lambda new: _with_digits(
            found, F.concat(new, F.pmod(-luhn_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")))))

    return bind(F.regexp_replace(found, "[^0-9]", ""), replaced)


def _phone(found: Column, key: str) -> Column:
    # Up to ten last digits are permuted, so a number keeps its pseudonym with or without its country code.
    def replaced(digits: Column) -> Column:
        size = F.least(F.length(digits), F.lit(10))
        head = F.substring(digits, F.lit(1), F.length(digits) - size)
        return F.when(F.length(digits).between(8, 15), _with_digits(
            found, F.concat(head, permute_characters(F.substring(digits, F.length(digits) - size + 1, size), key))))

    return bind(F.regexp_replace(found, "[^0-9]", ""), replaced)


def _address(found: Column, key: str) -> Column:
    def replaced(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda done, part: done * 256 + part)
        new = bind(permute_number(number, 1 << 16, 1 << 16, key), lambda n: F.concat_ws(
            ".", *(F.pmod(F.shiftright(n, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0))))
        return F.when(F.forall(parts, lambda part: part < 256), new)

    return bind(F.split(found, r"\.").cast("array<long>"), replaced)


def _date(found: Column, key: str) -> Column:
    def replaced(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(_FIRST_DAY).cast("date")).cast("long")
        return bind(day, lambda n: F.when(n.between(0, _DAYS * _DAYS - 1), F.date_format(F.date_add(
            F.lit(_FIRST_DAY).cast("date"), permute_number(n, _DAYS, _DAYS, key).cast("int")), form)))

    return F.when(found.contains("-"), replaced("yyyy-MM-dd")).otherwise(
        F.coalesce(replaced("dd/MM/yyyy"), replaced("MM/dd/yyyy")))


def _social(found: Column, key: str) -> Column:
    # Areas 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999 exist.
    area, group, serial = (F.substring(found, F.lit(at), F.lit(size)).cast("long") for at, size in ((1, 3), (5, 2), (8, 4)))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)

    def written(n: Column) -> Column:
        first = F.floor(n / (99 * 9999)) + 1
        return F.format_string("%03d-%02d-%04d", first + F.when(first > 665, 1).otherwise(0),
                               F.pmod(F.floor(n / 9999), F.lit(99)) + 1, F.pmod(n, F.lit(9999)) + 1)

    return F.when(valid, bind(permute_number(number, 898 * 99, 9999, key), written))


def _email(found: Column, key: str) -> Column:
    name = F.substring_index(found, "@", 1)
    return F.concat(permute_characters(name, key), F.lit("@"), F.substring_index(found, "@", -1))


def _secret(found: Column, key: str) -> Column:
    return F.when(found.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), permute_characters(found, key, hexadecimal=True)).otherwise(
        permute_characters(found, key))


def pseudonymize(text: Column, key: str) -> Column:
    """The text with a pseudonym for each valid piece of personal data."""
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    whole = lambda kind: r"^(?:" + PATTERNS[kind].replace(_BEFORE, "").replace(_AFTER, "") + r")$"
    kinds: list[tuple[str, Callable[[Column, str], Column]]] = [
        ("address", _address), ("date", _date), ("social", _social), ("card", _card), ("phone", _phone)]

    def replaced(found: Column) -> Column:
        new = F.when(found.contains("@"), _email(found, key))
        for kind, permute in kinds:
            new = new.when(found.rlike(whole(kind)), permute(found, key))
        return F.coalesce(new.otherwise(_secret(found, key)), found)

    between, values = F.split(text, pattern), F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), replaced)
    rebuilt = F.array_join(F.zip_with(between, values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    return F.when(text.rlike(_CANDIDATE), rebuilt).otherwise(text)
