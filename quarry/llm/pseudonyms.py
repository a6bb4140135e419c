"""Format-preserving pseudonyms for personal data in texts, with built-in functions only.

Card, phone, social-security and IP numbers, dates and the names in e-mail
addresses are found by their form and validated, then replaced by a keyed
permutation of all values of that form. The same value gets the same pseudonym in
every document, different values get different ones, and a pseudonym is as valid
as what it replaces. Only the key leads back.

A value is a list of symbols, each with its own number of choices: digits have ten,
an IP number's bytes 256. A Feistel network permutes it: eight times, a keyed hash
of one half is added to the other half, symbol by symbol, modulo its choices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
DOTTED_DATE = r"(?<![\d.])\d{2}\.\d{2}\.\d{4}(?!\.?\d)"
SLASHED_DATE = r"(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])"
PHONE = r"(?<![\d+])(?:\+1[2-9]\d{2}[2-9]\d{6}(?!\d)|(?:\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-])|\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}(?![\d-]))"
ABROAD = r"(?<![\d+])\+[2-9]\d{0,2}(?:[ .-]?\(?\d{1,5}\)?){2,5}(?!\d)"
FORMS = [EMAIL, IP, ISO_DATE, DOTTED_DATE, SLASHED_DATE, SOCIAL, CARD.replace(r"\1", r"[ -]").replace("([ -])", "[ -]"), PHONE, ABROAD]
ANY = "|".join(FORMS)
ROUNDS = 8


def _whole(form: str) -> str:
    return f"^(?:{form})$"


def permute(symbols: Column, choices: Column, key: str, form: str) -> Column:
    """Permute ``symbols`` (from 0) among all lists with these numbers of ``choices``."""
    half = F.floor(F.size(symbols) / 2).cast("int")

    def halves(x: Column, first: str, second: str) -> list[Column]:
        return [F.slice(x, F.lit(1), half).alias(first), F.slice(x, half + 1, F.size(x) - half).alias(second)]

    def turn(state: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws(",", F.lit(key), F.lit(form), number, F.array_join(state["b"].cast("array<string>"), ",")), 512)

        def add(hashed: Column) -> Column:
            return F.transform(state["a"], lambda x, i: F.pmod(
                x + F.conv(F.substring(hashed, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int"), F.get(state["ca"], i)))

        # the one-element array binds the digest, so it's computed once for all symbols
        return F.struct(state["b"].alias("a"), F.get(F.transform(F.array(digest), add), F.lit(0)).alias("b"),
                        state["cb"].alias("ca"), state["ca"].alias("cb"))

    start = F.struct(*halves(symbols, "a", "b"), *halves(choices, "ca", "cb"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _replace_characters(text: Column, key: str, form: str, lowest: str = "") -> Column:
    """Permute letters among letters of their case and digits among digits; other signs stay.

    ``lowest`` lists places (from 0, among the digits) where only 2 to 9 are valid.
    """
    def base(c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65).otherwise(-1)

    def count(c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Za-z]"), 26).otherwise(1)

    def mix(all_characters: Column) -> Column:
        symbols = F.transform(all_characters, lambda c: F.when(base(c) < 0, 0).otherwise(F.ascii(c) - base(c)))
        mixed = permute(symbols, F.transform(all_characters, count), key, form)
        return F.array_join(F.zip_with(all_characters, mixed, lambda c, n: F.when(base(c) < 0, c).otherwise(F.char(n + base(c)))), "")

    return _with(_characters(text), mix)


def _digits(text: Column) -> Column:
    return F.transform(_characters(F.regexp_replace(text, "[^0-9]", "")), lambda c: c.cast("int"))


def _fill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced by ``digits`` in order."""
    step = F.aggregate(_characters(pattern), F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
                       lambda s, c: F.struct(F.concat(s["out"], F.when(c.rlike("[0-9]"), F.get(digits, s["at"]).cast("string")).otherwise(c)).alias("out"),
                                             (s["at"] + F.when(c.rlike("[0-9]"), 1).otherwise(0)).alias("at")), lambda s: s["out"])
    return step


def luhn_sum(digits: Column) -> Column:
    """The weighted sum of a card number's digits; a multiple of ten if it is valid."""
    weighted = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighted, F.lit(0), lambda s, d: s + d)


def _card(text: Column, key: str) -> Column:
    """A valid number's digits but the first are permuted, and the last makes it valid again."""
    def mix(digits: Column) -> Column:
        inner = F.slice(digits, F.lit(2), F.size(digits) - 2)
        mixed = F.concat(F.slice(digits, 1, 1), permute(inner, F.transform(inner, lambda _: F.lit(10)), key, "card"))
        whole = _with(mixed, lambda m: F.concat(m, F.array(F.pmod(-luhn_sum(F.concat(m, F.array(F.lit(0)))), F.lit(10)))))
        return F.when(luhn_sum(digits) % 10 == 0, _with(whole, lambda w: _fill(text, w))).otherwise(text)

    return _with(_digits(text), mix)


def _phone(text: Column, key: str, abroad: bool) -> Column:
    """Country codes stay; at home, area and exchange go on beginning with 2 to 9, or an area with 0 or 1."""
    head = F.regexp_extract(text, r"^(\+[2-9]\d{0,2}|)" if abroad else r"^(\+1[ .-]?|)", 1)
    rest = F.substring(text, F.length(head) + 1, F.length(text))

    def mix(digits: Column) -> Column:
        unassigned = F.get(digits, F.lit(0)) < 2
        low = (lambda i: F.lit(0)) if abroad else (lambda i: F.when((i == 3) | (i == 0) & ~unassigned, 2).otherwise(0))
        count = (lambda i: F.lit(10)) if abroad else (lambda i: F.when((i == 0) & unassigned, 2).otherwise(10 - low(i)))
        symbols = F.transform(digits, lambda d, i: d - low(i))
        mixed = permute(symbols, F.transform(digits, lambda d, i: count(i)), key, "phone")
        return F.concat(head, _with(F.transform(mixed, lambda d, i: d + low(i)), lambda m: _fill(rest, m)))

    return _with(_digits(rest), mix)


def _ip(text: Column, key: str) -> Column:
    return _with(F.transform(F.split(text, r"\."), lambda x: x.cast("int")), lambda parts: F.when(
        F.exists(parts, lambda x: x > 255), text).otherwise(F.array_join(permute(parts, F.transform(parts, lambda _: F.lit(256)), key, "ip").cast("array<string>"), ".")))


def _social(text: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001 are valid."""
    def mix(parts: Column) -> Column:
        area, group, serial = (F.get(parts, F.lit(i)) for i in range(3))
        symbols = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
        valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        written = _with(permute(symbols, F.array(F.lit(898), F.lit(99), F.lit(9999)), key, "social"), lambda m: F.format_string(
            "%03d-%02d-%04d", F.get(m, F.lit(0)) + F.when(F.get(m, F.lit(0)) > 664, 2).otherwise(1), F.get(m, F.lit(1)) + 1, F.get(m, F.lit(2)) + 1))
        return F.when(valid, written).otherwise(text)

    return _with(F.transform(F.split(text, "-"), lambda x: x.cast("int")), mix)


def _date(text: Column, key: str, pattern: str, invalid: Column) -> Column:
    """A valid date moves within its century, whose days are a product: 75 x 487 with a leap day in year 00, else 92 x 397."""
    def mix(day: Column) -> Column:
        century = F.floor(F.year(day) / 100).cast("int")
        first, leap = F.make_date(century * 100, F.lit(1), F.lit(1)), century % 4 == 0
        rows, columns = F.when(leap, 75).otherwise(92), F.when(leap, 487).otherwise(397)
        number = F.datediff(day, first)
        mixed = permute(F.array(F.floor(number / columns).cast("int"), number % columns), F.array(rows, columns), key, "date")
        moved = _with(mixed, lambda m: F.date_format(F.date_add(first, F.get(m, F.lit(0)) * columns + F.get(m, F.lit(1))), pattern))
        return F.when(day.isNull() | (F.year(day) < 1000), invalid).otherwise(moved)

    parts = [F.substring(text, pattern.index(x) + 1, len(x)) for x in ("yyyy", "MM", "dd")]
    return _with(F.concat_ws("-", *parts).try_cast("date"), mix)


def _is_day_first(text: Column) -> Column:
    return F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)).try_cast("date").isNotNull() & (F.substring(text, 7, 1) != "0")


def _day_first(text: Column, key: str) -> Column:
    """A slashed date that can only be read day first moves among such dates of its century, so it never meets one read month first.

    Days up to 28 occur in every month and are permuted with it; the 29th to 31st stay
    and get another month that has them, but for leap days, which get another leap year.
    """
    day, month, year = (F.substring(text, i, n).cast("int") for i, n in ((1, 2), (4, 2), (7, 4)))
    short, century = year % 100, F.floor(year / 100).cast("int")
    months = F.when(day == 31, F.array(*map(F.lit, (1, 3, 5, 7, 8, 10, 12)))).otherwise(F.array(*map(F.lit, (1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12))))
    every_fourth = century % 4 == 0
    leap = F.floor(short / 4).cast("int") - F.when(every_fourth, 0).otherwise(1)
    columns = F.when(every_fourth, 5).otherwise(4)

    def written(d: Column, m: Column, y: Column) -> Column:
        return F.format_string("%02d/%02d/%04d", d, m, century * 100 + y)

    def mix(symbols: list[Column], choices: list[Column | int], form: str, use) -> Column:
        counts = F.array(*[x if isinstance(x, Column) else F.lit(x) for x in choices])
        return _with(permute(F.array(*symbols), counts, key, form), lambda m: use(*[F.get(m, F.lit(i)) for i in range(len(symbols))]))

    return (F.when(day <= 28, mix([day - 13, month - 1, short], [16, 12, 100], "day first", lambda d, m, y: written(d + 13, m + 1, y)))
            .when(month == 2, mix([F.floor(leap / columns).cast("int"), leap % columns], [F.when(every_fourth, 5).otherwise(6), columns], "leap day",
                                  lambda a, b: written(day, month, (a * columns + b + F.when(every_fourth, 0).otherwise(1)) * 4)))
            .otherwise(mix([F.array_position(months, month).cast("int") - 1, short], [F.size(months), 100], "late day",
                           lambda m, y: written(day, F.get(months, m), y))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value in one of the known forms; an invalid value stays."""
    return (F.when(value.contains("@"), F.concat(_replace_characters(F.substring_index(value, "@", 1), key, "email"), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(value.rlike(_whole(IP)), _ip(value, key))
            .when(value.rlike(_whole(ISO_DATE)), _date(value, key, "yyyy-MM-dd", value))
            .when(value.rlike(_whole(DOTTED_DATE)), _date(value, key, "dd.MM.yyyy", value))
            .when(value.rlike(_whole(SLASHED_DATE)), _date(
                value, key, "MM/dd/yyyy", F.when(_is_day_first(value), _day_first(value, key)).otherwise(value)))
            .when(value.rlike(_whole(SOCIAL)), _social(value, key))
            .when(value.rlike(_whole(PHONE)), _phone(value, key, False))
            .when(value.startswith("+"), _phone(value, key, True))
            .otherwise(_card(value, key)))


def pseudonymize(docs: DataFrame, key: str, found: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows, columns and other text stay.

    ``key`` is secret: whoever has it can link and reverse pseudonyms. ``found`` names
    a column to add with the number of values in a known form.

    Slashed dates are read month first, or day first where that isn't a date. Null
    and empty texts stay as they are.
    """
    text = F.col("text").cast("string")
    values = F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))
    parts = F.zip_with(F.split(text, ANY, -1), F.transform(values, lambda x: pseudonym(x, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    # few texts have a digit next to a sign or digit, or an @; the others need no closer look
    some = text.rlike(r"@|[0-9][0-9.-][0-9]")
    changed = {"text": F.when(some, F.array_join(parts, "")).otherwise(text)}
    if found:
        changed[found] = F.when(some, F.size(values)).otherwise(0)
    return docs.withColumns(changed)
