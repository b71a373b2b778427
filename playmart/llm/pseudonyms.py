"""Personal data replaced by format-preserving pseudonyms, in DataFrame functions only.

Card and account numbers, phone numbers, national ids, network addresses and dates are found
by pattern, validated, and permuted within their own format by a keyed Feistel network: the
digits change, the layout stays. A permutation never merges two values, and equal values get
equal pseudonyms in every document, so records stay linkable without showing whom they are
about. Card numbers must pass the Luhn check and international account numbers (IBANs) theirs,
before and after; other long numbers are neither and stay. E-mail addresses and long hexadecimal secrets, which have no such format to
keep, become keyed digests.

Whoever knows the key can undo the numbers; keep it as secret as the original text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
DAYS = 1 << 16
#: More steps than the permutation of all days ever takes through days up to 12 in a row.
WALK = 64

EMAIL = (r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+")
SECRET = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
DATE = (r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}"
        r"|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])")
PHONE = (r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
         r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])"
         r"|(?<![0-9-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9-])")
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: Groups of four are taken as far as they go: a year or another number may stand before a card.
GROUPS = r"[0-9]{4}(?:[ -][0-9]{4}){3,}"
CARD = rf"(?<![0-9])(?:{GROUPS}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}|[0-9]{{13,19}})(?![0-9])"
#: Length of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
IBAN = (r"(?<![\p{L}\p{N}])(?=[A-Z]{2}[0-9]{2})(?:"
        + "|".join(f"(?:{names})[0-9]{{2}}(?: ?[0-9A-Z]){{{n - 4}}}" for n, names in IBAN_LENGTHS.items())
        + r")(?![\p{L}\p{N}])")
ANY = "|".join((EMAIL, SECRET, ADDRESS, DATE, PHONE, NATIONAL_ID, IBAN, CARD))


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permuted(left: Column, right: Column, left_size: Column, right_size: Column,
             format_name: Column, key: str) -> Column:
    """Feistel permutation of pairs with 0 <= left < left_size and 0 <= right < right_size.

    Each round adds a keyed hash of one half to the other, modulo that half's size, so any
    two sizes work and every step can be undone. Returns struct(a, b).
    """
    def half(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long")

    def turn(state: Column, i: Column) -> Column:
        noise = F.conv(F.substring(_digest(key, format_name, i, state["b"]), 1, 15), 16, 10)
        size = F.when(i % 2 == 1, left_size).otherwise(right_size)
        return F.struct(state["b"].alias("a"),
                        half(F.pmod(state["a"] + noise.cast("long"), size)).alias("b"))

    start = F.struct(half(left).alias("a"), half(right).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, F.lit("0")).cast("long")


def permuted_digits(digits: Column, key: str) -> Column:
    """Permute a string of 2 to 36 digits among all strings of its length."""
    n = F.length(digits)
    front = F.floor(n / 2).cast("int")
    back = n - front
    out = permuted(F.substring(digits, F.lit(1), front).cast("long"),
                   F.substring(digits, front + 1, back).cast("long"),
                   _power(front), _power(back), F.concat(F.lit("digits"), n), key)
    return F.concat(F.lpad(out["a"].cast("string"), front, F.lit("0")),
                    F.lpad(out["b"].cast("string"), back, F.lit("0")))


def _luhn_sum(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        value = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card_digits(digits: Column, key: str) -> Column:
    """Permute a number that passes the Luhn check among those of its length that pass it."""
    payload = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10))
    return F.concat(payload, check.cast("string"))


def _laid_out(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced, in order, by ``digits``."""
    def place(i: Column) -> Column:
        at = F.substring(layout, i, F.lit(1))
        seen = F.length(F.regexp_replace(F.substring(layout, F.lit(1), i), "[^0-9]", ""))
        return F.when(at.between("0", "9"), F.substring(digits, seen, F.lit(1))).otherwise(at)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(layout)), place), "")


def _card(value: Column, key: str) -> Column:
    """A card number's pseudonym; numbers that fail the Luhn check stay."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(_luhn_sum(digits) % 10 == 0, _laid_out(value, _card_digits(digits, key))).otherwise(value)


def _grouped_cards(value: Column, key: str) -> Column:
    """Groups of four digits with each four of them that make a card number replaced:
    struct(text, n), n being the number of cards."""
    def step(state: Column, i: Column) -> Column:
        four = F.substring(value, 5 * i + 1, F.lit(19))
        digits = F.regexp_replace(four, "[^0-9]", "")
        card = (F.length(digits) == 16) & (_luhn_sum(digits) % 10 == 0)
        after = F.substring(value, 5 * i + 20, F.lit(1))
        text = (F.when(i < state["next"], "").when(card, F.concat(_card(four, key), after))
                 .otherwise(F.substring(value, 5 * i + 1, F.lit(5))))
        found = (i >= state["next"]) & card
        return F.struct(F.coalesce(F.concat(state["text"], text), F.lit("")).alias("text"),
                        F.coalesce(state["n"] + found.cast("int"), F.lit(0)).alias("n"),
                        F.coalesce(F.when(found, i + 4).otherwise(state["next"]), F.lit(0)).alias("next"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"), F.lit(0).alias("next"))
    groups = F.sequence(F.lit(0), F.floor(F.length(value) / 5).cast("int"))
    return F.aggregate(groups, start, step, lambda s: F.struct(s["text"].alias("text"), s["n"].alias("n")))


def _remainder(account: Column) -> Column:
    """An IBAN's remainder by 97: country and check digits go last and letters count from 10."""
    def add(total: Column, i: Column) -> Column:
        sign = F.substring(moved, i, F.lit(1))
        number = F.when(sign.between("0", "9"), sign.cast("int")).otherwise(F.ascii(sign) - 55)
        return F.coalesce((total * F.when(number > 9, 100).otherwise(10) + number) % 97, F.lit(0))

    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """An IBAN's pseudonym: its digits are permuted and the check digits follow them. Country and
    letters, which name the bank, stay, and so do numbers that fail the check."""
    own = F.substring(value, F.lit(5), F.length(value))
    new = _laid_out(own, permuted_digits(F.regexp_replace(own, "[^0-9]", ""), key))
    country = F.substring(value, 1, 2)
    check = 98 - _remainder(F.replace(F.concat(country, F.lit("00"), new), F.lit(" "), F.lit("")))
    return F.when(_remainder(F.replace(value, F.lit(" "), F.lit(""))) == 1,
                  F.concat(country, F.lpad(check.cast("string"), 2, "0"), new)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    part = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in (1, 2, 3, 4)]
    size = F.lit(1 << 16).cast("long")
    out = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], size, size,
                   F.lit("address"), key)
    octets = [F.shiftright(out["a"], 8), out["a"] % 256, F.shiftright(out["b"], 8), out["b"] % 256]
    return F.concat_ws(".", *[o.cast("string") for o in octets])


def _day(value: Column, pattern: str) -> Column:
    """Days from FIRST_DAY to a date, NULL if ``value`` is none within DAYS."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    return F.when(day.between(0, DAYS - 1), day)


def _moved(day: Column, key: str) -> Column:
    """Permute the days within DAYS of FIRST_DAY."""
    size = F.lit(256).cast("long")
    out = permuted(F.shiftright(day, 8), F.pmod(day, F.lit(256)), size, size, F.lit("date"), key)
    return (out["a"] * 256 + out["b"]).cast("int")


def _date(value: Column, pattern: str, key: str) -> Column:
    """Days within DAYS of FIRST_DAY are permuted among themselves; anything else is no date
    of a living person and stays."""
    day = _day(value, pattern)
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), _moved(day, key))
    return F.when(day.isNotNull(), F.date_format(moved, pattern)).otherwise(value)


def _slashed_date(value: Column, key: str) -> Column:
    """Dates are read month first, or day first where that is no date. The latter have days above
    12 and are permuted on until they have one again, so that no two dates merge."""
    def date(day: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), day)

    def walk(day: Column, _: Column) -> Column:
        return F.coalesce(F.when(F.dayofmonth(date(day)) > 12, day).otherwise(_moved(day, key)), F.lit(0))

    day = _day(value, "dd/MM/yyyy")
    last = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), F.coalesce(_moved(day, key), F.lit(0)), walk)
    return (F.when(F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).isNotNull(), _date(value, "MM/dd/yyyy", key))
             .when(day.isNotNull(), F.date_format(date(last), "dd/MM/yyyy")).otherwise(value))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``ANY``."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    secret = F.substring(F.concat(_digest(key, F.lit("a"), F.lower(value)),
                                  _digest(key, F.lit("b"), F.lower(value))), F.lit(1), F.length(value))
    return (F.when(value.contains("@"), F.concat(
                F.lit("user"), F.substring(_digest(key, F.lit("email"), F.lower(value)), 1, 12),
                F.lit("@example.invalid")))
             .when(value.rlike(r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"),
                   F.when(value == F.upper(value), F.upper(secret)).otherwise(secret))
             .when(value.rlike(rf"^(?:{OCTET}\.){{3}}{OCTET}$"), _address(value, key))
             .when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _date(value, "yyyy-MM-dd", key))
             .when(value.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), _date(value, "dd.MM.yyyy", key))
             .when(value.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), _slashed_date(value, key))
             .when(value.rlike("^[A-Z]{2}[0-9]{2}"), _account(value, key))
             .when(value.rlike(f"^{GROUPS}$"), _grouped_cards(value, key)["text"])
             .when(value.rlike("^(?:[0-9]{13,}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$"), _card(value, key))
             .otherwise(_laid_out(value, permuted_digits(digits, key))))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text",
                 count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and the number of values changed.

    The same value becomes the same pseudonym in every row and every run with this key. NULL
    stays NULL with a count of 0; texts without personal data stay as they are. Rows, their
    number and other columns are kept; a column already called ``count_col`` is replaced.
    """
    def changed(value: Column) -> Column:
        new = pseudonym(value, key)
        return F.when(value.rlike(f"^{GROUPS}$"), _grouped_cards(value, key)).otherwise(
            F.struct(new.alias("text"), F.lit(1).alias("n")))

    found = F.regexp_extract_all(F.col(text_col), F.lit(ANY), F.lit(0))
    marked = docs.drop(count_col).withColumn("_found", found).withColumn("_new", F.transform("_found", changed))
    around = F.split(F.col(text_col), ANY, -1)
    joined = F.zip_with(around, F.col("_new"), lambda before, new: F.concat(
        before, F.coalesce(new["text"], F.lit(""))))
    text = F.when(F.size("_found") > 0, F.array_join(joined, "")).otherwise(F.col(text_col))
    count = F.aggregate(F.zip_with("_found", "_new", lambda value, new: F.when(
        value == new["text"], 0).otherwise(new["n"])), F.lit(0), lambda a, b: F.coalesce(a + b, F.lit(0)))
    return marked.withColumns({text_col: text, count_col: F.coalesce(count, F.lit(0)).cast("long")}).drop(
        "_found", "_new")
