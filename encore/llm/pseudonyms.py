"""Format-preserving pseudonyms for personal data in texts.

Validated e-mail addresses, payment card numbers, phone numbers, network
addresses, social security numbers and dates are replaced by other valid ones
of the same form. Each replacement is a keyed permutation (a Feistel network)
of the values of its form: equal values stay equal in all documents, however
they are spelled, different values stay different, and the key's owner can
revert it. Separators and letter case are put back after the permutation.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import read_table

ROUNDS = 6
#: Numbers side by side that are put together at once.
PART = 256
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d)"
SOCIAL = r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])"
DATE = r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w-]|\.\d)"
#: Card numbers as they are usually written: unbroken, by fours, 4-6-5, 4-6-4, 6-13 or 8-8.
CARD = (r"\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -](?:\d{1,4}|\d{4}[ -]\d{1,3})|\d{4}[ -]\d{6}[ -]\d{4,5}"
        r"|\d{6}[ -]\d{13}|\d{8}[ -]\d{8}")
#: Ten digits as in North America, where area and exchange begin with 2 to 9.
BARE_PHONE = r"[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}"
#: Ten digits in the same groups, known as a phone number by a country code or a bracketed area.
TEN_DIGITS = r"(?:\+\d{1,3}[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-])|\(\d{3}\) ?)\d{3}[ .-]\d{4}"
#: One more digit of a phone number, unless another form begins there.
_DIGIT = rf"(?:[ ./-](?!{EMAIL}|{SOCIAL}|{DATE}|{ADDRESS}|{BARE_PHONE}(?![\w-])|(?:{CARD})(?![\w-]|[ -]\d{{4}})))?\d"
PHONE = (rf"(?<![\w.-])(?:{BARE_PHONE}|{TEN_DIGITS}|\+\d{{1,3}}(?:{_DIGIT}){{6,12}}"
         rf"|(?:\+\d{{1,3}}[ .-]?\(\d{{1,5}}\)|\(\d{{2,5}}\))(?:{_DIGIT}){{5,12}})(?![\w-])")
#: Country codes have one to three digits; which ones go on is laid down by their first two.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d{1,2})"
OTHERS = "|".join((EMAIL, PHONE, SOCIAL, DATE, ADDRESS))
#: Any other grouping; only a number that stands alone is read so.
LOOSE_CARD = r"\d(?:[ -]?\d){12,18}"
#: Numbers side by side, up to one that begins another form. Which of them make up a card is for the check digit to say.
NUMBERS = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:[ -](?!{OTHERS})\d++(?!\w))*+"
#: An earlier form wins where two begin at the same place.
ANY = f"{OTHERS}|{NUMBERS}"
#: The same with one card number at a time, for counting.
EACH = rf"{OTHERS}|(?<![\w.-])(?:{CARD}|\d(?:(?:[ -](?!{OTHERS}))?\d){{12,18}})(?![\w-])"
#: Every form holds this; most texts don't and need no closer look.
HINT = r"@|\d[ .-]?\d"


def _named(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permuted_text(text: Column, key: str, tweak: str) -> Column:
    """Permute letters and digits in their places; other characters stay.

    Each round shifts one half of the text, character by character within its
    own alphabet, by a keyed hash of the other half.
    """
    def shifted(half: Column, other: Column, step: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), step, other), 256)
        return _named(stream, lambda s: moved_by(half, s))

    def moved_by(half: Column, stream: Column) -> Column:
        def moved(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(stream, i % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            code = F.ascii(c)

            def within(first: int, size: int) -> Column:
                return F.char(first + F.pmod(code - first + by, F.lit(size)))

            return (F.when(code.between(48, 57), within(48, 10)).when(code.between(97, 122), within(97, 26))
                    .when(code.between(65, 90), within(65, 26)).otherwise(c))

        return F.array_join(F.transform(F.split(half, ""), moved), "")

    cut = F.length(text) / 2
    start = F.struct(F.substring(text, F.lit(1), cut.cast("int")).alias("a"),
                     F.substring(text, cut.cast("int") + 1, F.length(text)).alias("b"))
    steps = F.array(*map(F.lit, range(ROUNDS)))
    # the halves swap by turns instead of moving, so that they may differ in length
    return F.aggregate(steps, start, lambda s, i: F.struct(
        F.when(i % 2 == 0, shifted(s["a"], s["b"], i)).otherwise(s["a"]).alias("a"),
        F.when(i % 2 == 1, shifted(s["b"], s["a"], i)).otherwise(s["b"]).alias("b")),
        lambda s: F.concat(s["a"], s["b"]))


def permuted_number(value: Column, high: int, low: int, key: str, tweak: str) -> Column:
    """Permute whole numbers from 0 to ``high * low - 1``."""
    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, F.lit(low)).cast("long").alias("b"))
    steps = F.array(*map(F.lit, range(ROUNDS)))

    def moved(half: Column, size: int, other: Column, step: Column) -> Column:
        by = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), step, other), 256), 1, 12), 16, 10)
        return F.pmod(half + by.cast("long"), F.lit(size))

    return F.aggregate(steps, start, lambda s, i: F.struct(
        F.when(i % 2 == 0, moved(s["a"], high, s["b"], i)).otherwise(s["a"]).alias("a"),
        F.when(i % 2 == 1, moved(s["b"], low, s["a"], i)).otherwise(s["b"]).alias("b")),
        lambda s: s["a"] * low + s["b"])


def _valid_card(m: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(m, "[ -]", ""))


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(form, ""), start, lambda s, c: F.struct(
        F.concat(s["text"], F.when(c.rlike("[0-9]"), F.substring(digits, s["next"], F.lit(1))).otherwise(c)).alias("text"),
        (s["next"] + F.when(c.rlike("[0-9]"), 1).otherwise(0)).alias("next")), lambda s: s["text"])


def _card(m: Column, key: str) -> Column:
    """The first digit (the network) stays; the last one is the check digit of the rest."""
    body = F.concat(F.substring(m, 1, 1), permuted_text(F.substring(m, F.lit(2), F.length(m) - 2), key, "card"))
    digits = F.array(*(F.lit(str(d)) for d in range(10)))
    return _named(body, lambda b: F.concat(b, F.filter(digits, lambda d: _valid_card(F.concat(b, d)))[0]))


def _cards(m: Column, key: str) -> Column:
    """Replace every card among numbers side by side; numbers before and after it stay."""
    def replaced(groups: Column) -> Column:
        def joined(i: Column, n: Column) -> Column:
            return F.array_join(F.slice(groups, i + 1, n), "")

        def is_card(i: Column, n: Column) -> Column:
            def fits(number: Column) -> Column:
                alone = (i == 0) & (n == F.size(groups)) & number.rlike(f"^[ -]?(?:{LOOSE_CARD})$")
                return F.length(number).between(13, 38) & _valid_card(number) & (number.rlike(f"^[ -]?(?:{CARD})$") | alone)

            return _named(joined(i, n), fits)

        def step(s: Column, i: Column) -> Column:
            usual = F.array(*map(F.lit, (1, 4, 5, 3, 2)))
            sizes = F.when((i == 0) & (F.size(groups) <= 19), F.array_append(usual, F.size(groups))).otherwise(usual)
            size = F.get(F.filter(sizes, lambda n: is_card(i, n)), F.lit(0))
            text = _named(size, lambda n: F.when(n.isNull(), groups[i]).otherwise(
                _named(joined(i, n), lambda t: _refilled(t, _card(F.regexp_replace(t, "[ -]", ""), key)))))
            taken = F.struct(F.concat(s["text"], text).alias("text"), (i + F.coalesce(size, F.lit(1))).alias("next"))
            return F.when(i < s["next"], s).otherwise(taken)

        def part(s: Column, first: Column) -> Column:
            """The next numbers; long runs are put together in parts, so that time stays in line with their length."""
            numbers = F.sequence(first, F.least(first + PART - 1, F.size(groups) - 1))
            start = F.struct(F.lit("").alias("text"), s["next"].alias("next"))
            return F.aggregate(numbers, start, step, lambda t: F.struct(F.concat(s["text"], t["text"]).alias("text"), t["next"].alias("next")))

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1, F.lit(PART)), start, part, lambda s: s["text"])

    return _named(F.regexp_extract_all(m, F.lit(r"[ -]?\d+"), F.lit(0)), replaced)


def _phone(m: Column, key: str) -> Column:
    """Country code and first digit stay.

    Ten digits without a code are read like those after +1: there the first
    digit of the exchange stays too. A bracketed zero after a code isn't dialled
    and belongs to the spelling.
    """
    coded = m.startswith("+")
    form = F.when(coded, F.replace(m, F.lit("(0)"), F.lit("(o)"))).otherwise(m)

    def changed(d: Column) -> Column:
        ten = F.when(coded, (F.length(d) == 11) & d.startswith("1")).otherwise(F.length(d) == 10)
        local = F.substring(d, F.length(d) - 9, F.lit(10))
        free = permuted_text(F.concat(F.substring(local, 2, 2), F.substring(local, 5, 6)), key, "phone")
        north = _named(free, lambda f: F.concat(F.substring(d, F.lit(1), F.length(d) - 9), F.substring(f, 1, 2),
                                                F.substring(local, 4, 1), F.substring(f, 3, 6)))
        start = F.when(coded, F.substring(F.regexp_extract(F.concat(F.lit("+"), d), rf"^{COUNTRY}\d", 0), 2, 4)).otherwise(F.substring(d, 1, 1))
        other = _named(start, lambda x: F.concat(x, permuted_text(F.substring(d, F.length(x) + 1, F.length(d)), key, "phone")))
        return F.when(ten, north).otherwise(other)

    return F.replace(_refilled(form, _named(F.regexp_replace(form, "[^0-9]", ""), changed)), F.lit("(o)"), F.lit("(0)"))


def _address(m: Column, key: str) -> Column:
    parts = F.transform(F.split(m, r"\."), lambda x: x.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    new = permuted_number(value, 65536, 65536, key, "address")
    text = F.concat_ws(".", *(F.shiftright(new, 8 * k).bitwiseAND(F.lit(255)) for k in (3, 2, 1, 0)))
    return F.when(F.forall(parts, lambda x: x < 256), text).otherwise(m)


def _social(m: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = (F.substring(m, *at).cast("long") for at in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    value = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1
    new = permuted_number(value, 898 * 99, 9999, key, "social")
    first = F.floor(new / (99 * 9999))
    text = F.format_string("%03d-%02d-%04d", first + F.when(first >= 665, 2).otherwise(1),
                           F.pmod(F.floor(new / 9999), F.lit(99)) + 1, F.pmod(new, F.lit(9999)) + 1)
    return F.when(valid, text).otherwise(m)


def _date(m: Column, key: str) -> Column:
    """Valid dates from 1901 to 2100 stay within their hundred years (36,525 and 36,524 days)."""
    out = m
    for shape, size, form in ((r"^\d{4}-", 0, "yyyy-MM-dd"), (r"^\d\d\.", 0, "dd.MM.yyyy"), (r"^\d\d/", 0, "dd/MM/yyyy"),
                              (r"^\d\d/", 1, "MM/dd/yyyy")):
        day = F.to_date(F.try_to_timestamp(m, F.lit(form)))
        for first, high, low in (("1901-01-01", 75, 487), ("2001-01-01", 92, 397)):
            since = F.datediff(day, F.lit(first).cast("date"))
            new = F.date_add(F.lit(first).cast("date"), permuted_number(since, high, low, key, "date").cast("int"))
            fits = m.rlike(shape) & since.between(0, high * low - 1)
            if size:  # month first only where day first is no date
                fits = fits & F.try_to_timestamp(m, F.lit("dd/MM/yyyy")).isNull()
            out = F.when(fits, F.date_format(new, form)).otherwise(out)
    return out


def _email(m: Column, key: str) -> Column:
    """The domain stays; the name is permuted in lower case, and its capitals are put back."""
    name = F.substring_index(m, "@", 1)
    small = F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    new = F.zip_with(F.split(permuted_text(small, key, "email"), ""), F.split(name, ""),
                     lambda c, old: F.when(old.rlike("[A-Z]"), F.upper(c)).otherwise(c))
    return F.concat(F.array_join(new, ""), F.substring(m, F.length(name) + 1, F.length(m)))


def pseudonymized(text: Column, key: str) -> Column:
    """``text`` with every validated personal value replaced; null stays null."""
    def new(m: Column) -> Column:
        return (F.when(m.contains("@"), _email(m, key)).when(m.rlike(rf"^(?:[+(]|{BARE_PHONE}$)"), _phone(m, key))
                .when(m.rlike(f"^(?:{SOCIAL})$"), _social(m, key)).when(m.rlike(f"^(?:{DATE})$"), _date(m, key))
                .when(m.rlike(f"^(?:{ADDRESS})$"), _address(m, key)).otherwise(_cards(m, key)))

    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), new)
    pieces = F.zip_with(F.split(text, ANY, -1), found, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
    return F.when(text.rlike(HINT), F.array_join(pieces, "")).otherwise(text)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced; rows and other columns stay."""
    return docs.withColumn(column, pseudonymized(F.col(column), key))


def secret_key() -> str:
    """The key in ``PSEUDONYM_KEY``; without one, a random key that nobody can use again."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms in place of its personal data, and how many were found.

    Values link across documents of a run; across runs only with the same key.
    ``n_values`` counts what looks like one, valid or not; it is 0 for a null text.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    count = F.when(F.col("text").rlike(HINT), F.regexp_count("text", F.lit(EACH))).otherwise(0)
    return pseudonymize(docs.withColumn("n_values", count.cast("long")), key or secret_key())
