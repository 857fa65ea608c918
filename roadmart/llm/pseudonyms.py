"""Personal numbers and dates replaced by format-preserving pseudonyms.

Payment card, bank account, phone and social security numbers, IPv4 addresses and
dates are found in the text, validated, and permuted within the values of their kind by
a keyed Feistel network.  A card number so becomes another valid card number,
written the same way.  The same value gets the same pseudonym in every
document, which keeps documents linked, and whoever has the key can turn
pseudonyms back.  E-mail addresses get a keyed name at a reserved domain; these
can't be turned back.  Everything is column expressions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.columns import unused_name

ROUNDS = 10

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
#: Year first; month or day first (the day if the first number can't be a month); day first.
DATE = r"\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}[-/]\d{1,2}[-/]\d{4}|\d{1,2}\.\d{1,2}\.\d{4}"
SSN = r"\d{3}-\d{2}-\d{4}"
#: Usual ways to write a card number.  After four groups of four, three more digits may
#: belong to the number or be a security code.
CARD_LAYOUT = (r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?![ .-]?\d))?|\d{4}[ -]\d{6}[ -]\d{4,5})"
               r"(?![\w]|[.-]\d)")
#: Or any other groups, unless one of the usual ways begins within them.
CARD = rf"{CARD_LAYOUT}|(?!(?:\d{{1,12}}[ -]){{1,12}}{CARD_LAYOUT})\d(?:[ -]?\d){{12,18}}"
PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
#: With a country code, or as written in Germany and France.
OTHER_PHONE = (r"\+\d{1,15}(?:[ ./-]\d{1,8}| ?\(\d{1,4}\) ?\d{1,8}){0,6}"
               r"|0[1-9]\d{1,3}[ /-]\d{5,8}|0[1-9](?:[ .-]\d{2}){4}")
#: Codes of one and two digits; all others have three.
COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
#: Bank account numbers, in one piece or in groups of four.
IBAN = (r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}"
        r"| [A-Z0-9]{4}(?: (?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]*\d)[A-Z0-9]{1,3})?)")

#: Values stand alone: no letter, digit or part of a longer number next to them.
PERSONAL = (rf"(?<![A-Za-z0-9._%+-]){EMAIL}|(?<![\w.+-])(?:{IBAN}|{IPV4}|{DATE}|{SSN}|{PHONE}|{CARD}|{OTHER_PHONE})"
            r"(?![\w]|[.-]\d)")

#: At least 7 of 100 dates are written like any given one, so that a walk this long always meets one.
_LONGEST_WALK = 600


def feistel(value: Column, left_size: int | Column, right_size: int | Column, key: str, kind: str | Column,
            back: bool = False) -> Column:
    """Permute the numbers from 0 to left_size * right_size - 1, or turn that back.

    The number is split in two parts.  In turn, each gets a keyed hash of the
    other added, modulo its size.
    """
    left_size, right_size = (x if isinstance(x, Column) else F.lit(x).cast("long") for x in (left_size, right_size))
    start = F.struct(F.floor(value / right_size).cast("long").alias("l"), (value % right_size).cast("long").alias("r"))

    def step(state: Column, i: Column) -> Column:
        def moved(part: Column, other: Column, size: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), kind if isinstance(kind, Column) else F.lit(kind), i.cast("string"), other.cast("string")), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size
            return F.pmod(part - shift if back else part + shift, size)

        even = i % 2 == 0
        return F.struct(F.when(even, moved(state.l, state.r, left_size)).otherwise(state.l).alias("l"),
                        F.when(even, state.r).otherwise(moved(state.r, state.l, right_size)).alias("r"))

    rounds = F.array(*[F.lit(i) for i in (reversed(range(ROUNDS)) if back else range(ROUNDS))])
    return F.aggregate(rounds, start, step, lambda s: s.l * right_size + s.r)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def _padded(number: Column, width: int | Column) -> Column:
    width = width if isinstance(width, Column) else F.lit(width)
    return F.lpad(number.cast("string"), width, F.lit("0"))


def _written_like(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits`` (as many)."""
    return F.concat_ws("", F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.when(
        F.substring(text, i, F.lit(1)).between("0", "9"),
        F.substring(digits, F.length(_digits(F.substring(text, F.lit(1), i))), F.lit(1))
    ).otherwise(F.substring(text, i, F.lit(1)))))


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; ``doubled`` is 1 if the last digit counts twice, else 0."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + (i + doubled) % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _email(text: Column, key: str, back: bool) -> Column:
    if back:
        return text
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(text)), 256), 1, 16),
                    F.lit("@example.invalid"))


def _ipv4(text: Column, key: str, back: bool) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    new = feistel(value, 65536, 65536, key, "ipv4", back)
    quad = F.concat_ws(".", *[(F.shiftright(new, 8 * i) % 256).cast("string") for i in (3, 2, 1, 0)])
    return F.when(F.forall(parts, lambda p: p <= 255), quad)


def _century(date: Column) -> Column:
    """The first day of a date's century, and the century's number of days as a product.

    Every fourth century has a day more.  The last one ends with the year 9999.
    """
    number = F.floor((F.year(date) - 1) / 100).cast("int")
    left, right = (F.when(number == 99, last).when(number % 4 == 3, longer).otherwise(usual).cast("long")
                   for last, longer, usual in ((51, 75, 92), (709, 487, 397)))
    return F.struct(F.make_date(number * 100 + 1, F.lit(1), F.lit(1)).alias("start"), left.alias("left"), right.alias("right"))


def _date(text: Column, key: str, back: bool) -> Column:
    """Another date of the same century that is written, and read, the same way.

    Where not all dates are, the permutation is repeated until it comes to one that is.
    """
    dotted = text.contains(".")

    def read(parts: Column) -> Column:
        iso = F.length(parts[0]) == 4
        month_first = ~iso & ~dotted & (parts[0].cast("int") <= 12)
        year, month, day = (F.when(iso, parts[a]).when(month_first, parts[b]).otherwise(parts[c])
                            for a, b, c in ((0, 2, 2), (1, 0, 1), (2, 1, 0)))
        date = F.try_to_date(F.concat(year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyyMMdd")
        # Without dots, only a day over 12 shows that it comes first.
        return F.struct(date.alias("date"), F.when(iso, "iso").when(month_first, "month").when(dotted, "day")
                        .otherwise("late day").alias("order"))

    def permuted(seen: Column) -> Column:
        date, late, short = seen["date"], seen["order"] == "late day", F.length(text) < 10

        def fits(new: Column) -> Column:
            same_sizes = ((F.month(new) < 10) == (F.month(date) < 10)) & (
                (F.dayofmonth(new) < 10) == (F.dayofmonth(date) < 10))
            return (~short | same_sizes) & (~late | (F.dayofmonth(new) > 12))

        def within(century: Column) -> Column:
            start, left, right = century["start"], century["left"], century["right"]

            def moved(at: Column) -> Column:
                shift = feistel(F.datediff(at, start), left, right, key, F.date_format(start, "yyyy-MM-dd"), back)
                return F.date_add(start, shift.cast("int"))

            walked = F.aggregate(F.sequence(F.lit(0), F.lit(_LONGEST_WALK)), date,
                                 lambda at, i: F.when((i > 0) & fits(at), at).otherwise(moved(at)))
            return F.when(short | late, walked).otherwise(moved(date))

        return F.struct(F.when(date.isNotNull(), _with(_century(date), within)).alias("date"), seen["order"].alias("order"))

    def written(new: Column) -> Column:
        day = F.when(new["order"] == "iso", F.date_format(new["date"], "yyyy-MM-dd")).when(
            new["order"] == "month", F.date_format(new["date"], "MM-dd-yyyy")).otherwise(
            F.date_format(new["date"], "dd-MM-yyyy"))
        # As many digits in each part as before.
        return F.concat_ws("", F.zip_with(F.split(day, "-"), F.split(text, r"[-/.]"), lambda part, old: F.substring(
            part, F.length(part) - F.length(old) + 1, F.length(old))))

    return _with(_with(_with(F.split(text, r"[-/.]"), read), permuted), lambda new: F.when(
        new["date"].isNotNull(), _with(written(new), lambda digits: _written_like(text, digits))))


def _ssn(text: Column, key: str, back: bool) -> Column:
    area, group, serial = (F.regexp_extract(text, r"^(\d{3})-(\d{2})-(\d{4})$", i).cast("long") for i in (1, 2, 3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = area - 1 - F.when(area > 666, 1).otherwise(0)
    new = feistel((place * 99 + group - 1) * 9999 + serial - 1, 898, 99 * 9999, key, "ssn", back)
    area = F.floor(new / (99 * 9999)) + 1
    digits = F.concat(_padded(area + F.when(area >= 666, 1).otherwise(0), 3),
                      _padded(F.floor(new / 9999) % 99 + 1, 2), _padded(new % 9999 + 1, 4))
    return F.when(valid, _written_like(text, digits))


def _phone(text: Column, key: str, back: bool) -> Column:
    digits = _digits(text)
    number = F.substring(digits, F.length(digits) - 9, F.lit(10))
    area, exchange, line = (F.substring(number, a, n).cast("long") for a, n in ((1, 3), (4, 3), (7, 4)))
    new = feistel(((area - 200) * 800 + exchange - 200) * 10000 + line, 800, 800 * 10000, key, "phone", back)
    changed = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), _padded(F.floor(new / 8000000) + 200, 3),
                       _padded(F.floor(new / 10000) % 800 + 200, 3), _padded(new % 10000, 4))
    return F.when((area >= 200) & (exchange >= 200), _written_like(text, changed))


def _check_digit(payload: Column, total: Column | int = 0) -> Column:
    """The digit that brings the Luhn sum of ``payload`` to ``total``, modulo 10."""
    return F.pmod(total - _luhn_sum(payload, 1), F.lit(10)).cast("string")


def _one_card(text: Column, key: str, back: bool) -> Column:
    """The first digit (the kind of card) stays, the last is the check digit."""
    digits = _digits(text)
    free = F.length(digits) - 2
    half = F.floor(free / 2)
    value = F.substring(digits, F.lit(2), free).cast("long")
    new = feistel(value, F.pow(F.lit(10.0), half).cast("long"), F.pow(F.lit(10.0), free - half).cast("long"), key,
                  "card", back)
    changed = _with(F.concat(F.substring(digits, 1, 1), _padded(new, free)), lambda payload: F.concat(
        payload, _check_digit(payload)))
    return F.when(_luhn_sum(digits, 0) % 10 == 0, _with(changed, lambda new: _written_like(text, new)))


def _long_card(text: Column, key: str, back: bool) -> Column:
    """A number of 19 digits whose first 16 are no card number, and don't become one."""
    digits = _digits(text)
    value = F.concat(F.substring(digits, 2, 14), F.substring(digits, 17, 2)).cast("long")

    def changed(new: Column) -> Column:
        start = _with(F.concat(F.substring(digits, 1, 1), F.substring(new, 1, 14)), lambda start: F.concat(
            start, _check_digit(start, _luhn_sum(F.substring(digits, 1, 16), 0))))
        return _with(F.concat(start, F.substring(new, 15, 2)), lambda payload: F.concat(payload, _check_digit(payload)))

    new = _with(_padded(feistel(value, 10 ** 8, 10 ** 8, key, "long card", back), 16), changed)
    return F.when(_luhn_sum(digits, 0) % 10 == 0, _with(new, lambda new: _written_like(text, new)))


def _card(text: Column, key: str, back: bool) -> Column:
    four_groups = F.substring(text, 1, 19)
    with_code = _luhn_sum(_digits(four_groups), 0) % 10 == 0
    return F.when(text.rlike(r"^\d{4}([ -]\d{4}){3}[ -]\d{3}$"), F.when(with_code, F.concat(
        _with(four_groups, lambda card: _one_card(card, key, back)), F.substring(text, 20, 4))).otherwise(
        _long_card(text, key, back))).otherwise(_one_card(text, key, back))


def _any_digits(digits: Column, kept: Column, key: str, kind: str, back: bool) -> Column:
    """``digits`` (up to 18 after the first ``kept``) with all but the first ``kept`` permuted."""
    free = F.length(digits) - kept
    half = F.floor(free / 2)
    new = feistel(F.substring(digits, kept + 1, free).cast("long"), F.pow(F.lit(10.0), half).cast("long"),
                  F.pow(F.lit(10.0), free - half).cast("long"), key, kind, back)
    return F.concat(F.substring(digits, F.lit(1), kept), _padded(new, free))


def _other_phone(text: Column, key: str, back: bool) -> Column:
    """The country code stays, or the first two digits where there is none."""
    digits = _digits(text)
    kept = F.when(text.startswith("+"), F.length(F.regexp_extract(digits, f"^(?:{COUNTRY_CODE})", 0))).otherwise(2)
    return F.when((F.length(digits) - kept).between(6, 13), _with(
        _any_digits(digits, kept, key, "other phone", back), lambda new: _written_like(text, new)))


def _remainder(text: Column) -> Column:
    """``text`` modulo 97, where A to Z stand for 10 to 35."""
    def add(total: Column, i: Column) -> Column:
        char = F.substring(text, i, F.lit(1))
        return F.when(char <= "9", total * 10 + F.ascii(char) - 48).otherwise(total * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)


def _iban(text: Column, key: str, back: bool) -> Column:
    """Country and letters stay, the last 18 digits (or all) are permuted, the check digits follow.

    A card number may stand behind what only looks like the beginning of an account number.
    """
    solid, rest = F.replace(text, F.lit(" "), F.lit("")), F.substring(text, F.lit(6), F.length(text))
    country, account = F.substring(solid, 1, 2), F.substring(solid, F.lit(5), F.length(solid))
    digits = _digits(account)

    def changed(new: Column) -> Column:
        check = _padded(98 - _remainder(F.concat(new, country, F.lit("00"))), 2)
        joined = F.concat(country, check, new)
        return F.when(text.contains(" "), F.regexp_replace(joined, "(.{4})(?=.)", "$1 ")).otherwise(joined)

    new = _with(_any_digits(digits, F.greatest(F.length(digits) - 18, F.lit(0)), key, "iban", back),
                lambda new: _with(_written_like(account, new), changed))
    valid = (F.length(digits) >= 6) & (_remainder(F.concat(account, F.substring(solid, 1, 4))) == 1)
    return F.when(valid, new).when(rest.rlike(f"^(?:{CARD})$"), F.concat(F.substring(text, 1, 5), _card(rest, key, back)))


_KINDS: tuple[tuple[str, Callable[[Column, str, bool], Column]], ...] = (
    (EMAIL, _email), (IBAN, _iban), (IPV4, _ipv4), (DATE, _date), (SSN, _ssn), (PHONE, _phone), (CARD, _card),
    (OTHER_PHONE, _other_phone))


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one personal value, or the value itself if it isn't valid."""
    new = F.lit(None).cast("string")
    for pattern, kind in reversed(_KINDS):
        new = F.when(value.rlike(f"^(?:{pattern})$"), kind(value, key, back)).otherwise(new)
    return F.coalesce(new, value)


def pseudonymise(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``docs`` with all personal values in ``text`` replaced, and their number.

    All rows and columns are kept; ``replaced_values`` is added.  Null texts
    stay null.  With ``back``, pseudonyms of numbers and dates are turned back.
    """
    own = [c for c in docs.columns if c not in ("text", "replaced_values")]
    old, new = unused_name(docs.columns, "old"), unused_name(docs.columns, "new")
    some = F.col("text").rlike(r"[0-9@]")
    found = docs.select(*own, "text", F.when(some, F.regexp_extract_all("text", F.lit(f"({PERSONAL})"), 1)).alias(old))
    replaced = found.withColumn(new, F.when(F.size(old) > 0, F.transform(old, lambda v: pseudonym(v, key, back))))
    between = F.split("text", PERSONAL, -1)
    text = F.concat_ws("", F.flatten(F.zip_with(between, new, lambda gap, v: F.array(gap, F.coalesce(v, F.lit(""))))))
    changed = F.size(F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda x: x))
    return replaced.select(*own, F.when(F.col(new).isNull(), F.col("text")).otherwise(text).alias("text"),
                           F.when(F.col(new).isNull(), 0).otherwise(changed).alias("replaced_values"))
