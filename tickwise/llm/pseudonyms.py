"""Replaces personal numbers, dates, addresses and secrets by pseudonyms of the same format.

Values are found by pattern and validated: card numbers by their check digit, dates by the
calendar, network addresses by their range. The symbols of a valid value are permuted within
its format by a keyed Feistel network: a card number stays a valid card number, a date stays
a date. The permutation depends on the key and the value alone, so equal values get equal
pseudonyms in every document, different ones stay different, and no table of them is kept.

All of it is column expressions in one pass over the text, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Symbols that are permuted together; half of them fit a 64-bit number in base 36.
BLOCK = 24
#: Dates are permuted within hundred-year periods of 36,525 days, 75 times 487, counted from this day.
FIRST_DAY, DAY_PARTS = "1925-01-01", (75, 487)

#: Candidates by kind, in the order in which they are tried.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
    r"|(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}(?!-?\d)|0\d(?:[ .-]?\d\d){4}(?!-?\d)|0\d{2,4}[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,5})(?!-?\d)",
    "date": r"(?:19|20)\d\d(?:-\d\d-|/\d\d/|\.\d\d\.)\d\d(?!\d)|\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.)(?:19|20)\d\d(?!\d)",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "card": r"\d(?:[ -]?\d){12,18}(?![ -]?\d)",
    "social": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!\d)",
    "secret": r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])|(?<=password=)[0-9A-Za-z]{8,}|(?<=token = \")[0-9A-Za-z]{8,}",
}
_START = "(?<![A-Za-z0-9])"
#: Numbers of digits that a card can have, the most common first.
CARD_LENGTHS = (16, 15, 19, 14, 13, 18, 17)
#: How a card is written where other digits stand next to it: in groups of four or more, not led by a year.
_CARD_GROUPS = r"^(?!(?:19|20)\d\d[ -])(?:\d{4,}[ -])*\d+$"
#: Orders of year, month and day, as tried in turn. A date that fits two is read with the day first.
DATE_ORDERS = ("yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy", "d-M-yyyy", "M-d-yyyy")


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _feistel(left: Column, right: Column, sizes: tuple[Column, Column], secret: Column) -> Column:
    """Permutes the pairs (l, r) below ``sizes``: even rounds change l, odd ones r."""
    pair = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def step(state: Column, k: Column) -> Column:
        def noise(half: Column, size: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", secret, k.cast("string"), half.cast("string")), 256)
            return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

        new_left = F.pmod(state["l"] + noise(state["r"], sizes[0]), sizes[0])
        new_right = F.pmod(state["r"] + noise(state["l"], sizes[1]), sizes[1])
        even = k % 2 == 0
        return F.struct(F.when(even, new_left).otherwise(state["l"]).alias("l"), F.when(even, state["r"]).otherwise(new_right).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), pair, step)


def permute(symbols: Column, radix: int, key: str) -> Column:
    """A keyed permutation of the strings of each length over the first ``radix`` symbols of 0-9a-z.

    Strings of over ``BLOCK`` symbols are permuted block by block.
    """

    def mixed(block: Column, index: Column) -> Column:
        length = F.length(block)
        cut = F.floor(length / 2).cast("int")
        power = lambda n: F.conv(F.rpad(F.lit("1"), n + 1, F.lit("0")), radix, 10).cast("long")
        number = lambda part: F.coalesce(F.conv(part, radix, 10).cast("long"), F.lit(0).cast("long"))
        secret = F.concat_ws("|", F.lit(key), F.lit(str(radix)), length.cast("string"), index.cast("string"))
        pair = _feistel(number(F.substring(block, F.lit(1), cut)), number(F.substring(block, cut + 1, length)), (power(cut), power(length - cut)), secret)
        text = lambda n, width: F.lpad(F.lower(F.conv(n.cast("string"), 10, radix)), width, F.lit("0"))
        return _once(pair, lambda p: F.concat(text(p["l"], cut), text(p["r"], length - cut)))

    return F.array_join(F.transform(F.regexp_extract_all(symbols, F.lit(f".{{1,{BLOCK}}}"), F.lit(0)), mixed), "")


def _laid_out(value: Column, symbols: Column, places: str) -> Column:
    """``value`` with the characters of class ``places`` replaced by ``symbols`` in turn, capitals by capitals."""

    def character(i: Column) -> Column:
        old = F.substring(value, i, F.lit(1))
        rank = F.length(F.regexp_replace(F.substring(value, F.lit(1), i), f"[^{places}]", ""))
        new = F.substring(symbols, rank, F.lit(1))
        return F.when(old.rlike("[A-Z]"), F.upper(new)).when(old.rlike(f"[{places}]"), new).otherwise(old)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), character), "")


def _passes(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    return F.call_function("luhn_check", digits)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _any(text: Column) -> Column:
    """The pattern of all candidates in a text, with its valid card numbers spelled out.

    Which of the digits in a row are a card's shows only by the check digit, so every length is
    tried from the start of every group of digits.
    """
    runs = F.array_join(F.regexp_extract_all(text, F.lit(_START + r"\d[\d -]{11,}\d"), F.lit(0)), "\n")

    def spelled(digits: Column) -> Column:
        tried = [F.regexp_extract_all(digits, F.lit(rf"{_START}(?=(\d(?:[ -]?\d){{{n - 1}}})(?!\d))"), F.lit(1)) for n in CARD_LENGTHS]
        alone = F.regexp_extract_all(digits, F.lit(rf"{_START}(?<!\d[ -])({PATTERNS['card']})"), F.lit(1))
        grouped = F.filter(F.concat(*tried), lambda c: c.rlike(_CARD_GROUPS))
        return F.array_join(F.array_distinct(F.filter(F.concat(grouped, alone), lambda c: _passes(_digits(c)))), "|")

    before, after = (_START + "(?:", "|".join(p for kind, p in PATTERNS.items() if kind != "card") + ")")
    cards = F.when(runs != "", _once(runs, spelled)).otherwise("")
    return _once(cards, lambda c: F.when(c != "", F.concat(F.lit(before + "(?:"), c, F.lit(r")(?!\d)|" + after))).otherwise(before + after))


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the check digit that fits them."""
    body = _once(_digits(value), lambda d: permute(F.substring(d, F.lit(1), F.length(d) - 1), 10, key))
    checked = _once(body, lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), _passes)[0])
    return _once(checked, lambda symbols: _laid_out(value, symbols, "0-9"))


def _date(value: Column, key: str) -> Column:
    """The date is moved and written in the order and with the marks of the old one; null where no order fits."""
    plain = F.translate(value, "/.", "--")
    read = [(F.try_to_date(plain, order), order) for order in DATE_ORDERS]
    order = F.coalesce(*(F.when(day.isNotNull(), F.lit(name)) for day, name in read))
    days = F.date_diff(F.coalesce(*(day for day, _ in read)), F.lit(FIRST_DAY).cast("date"))
    period = DAY_PARTS[0] * DAY_PARTS[1]

    def moved(day: Column) -> Column:
        inside = F.pmod(day, F.lit(period))
        sizes = tuple(F.lit(n).cast("long") for n in DAY_PARTS)
        pair = _feistel(F.floor(inside / DAY_PARTS[1]), inside % DAY_PARTS[1], sizes, F.lit(f"{key}|date"))
        new = _once(pair, lambda p: p["l"] * DAY_PARTS[1] + p["r"])
        written = F.call_function("date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), (new + day - inside).cast("int")), order)
        return F.replace(written, F.lit("-"), F.regexp_extract(value, "[-/.]", 0))

    return _once(days, moved)


def _ip(value: Column, key: str) -> Column:
    size = F.lit(65536).cast("long")

    def mixed(o: Column) -> Column:
        pair = _feistel(o[0] * 256 + o[1], o[2] * 256 + o[3], (size, size), F.lit(f"{key}|ip"))
        octets = lambda p: F.array(*(x.cast("string") for half in "lr" for x in (F.floor(p[half] / 256), p[half] % 256)))
        return F.array_join(_once(pair, octets), ".")

    return _once(F.split(value, r"\.").cast("array<int>"), mixed)


def _rest(value: Column, kept: str, places: str, radix: int, key: str) -> Column:
    """The symbols after (or before) the part that ``kept`` matches are permuted in place."""
    head, tail = F.regexp_extract(value, kept, 1), F.regexp_extract(value, kept, 2)
    body = F.substring(value, F.length(head) + 1, F.length(value) - F.length(head) - F.length(tail))

    def mixed(b: Column) -> Column:
        symbols = permute(F.lower(F.regexp_replace(b, f"[^{places}]", "")), radix, key)
        return _once(symbols, lambda s: _laid_out(b, s, places))

    return F.concat(head, _once(body, mixed), tail)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a candidate, or null where it isn't valid as any kind."""
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    octets_fit = ~F.exists(F.split(value, r"\.").cast("array<int>"), lambda o: o > 255)
    return (
        F.when(whole("email"), _rest(value, "^()[^@]*(@.*)$", "0-9A-Za-z", 36, key))
        .when(whole("phone"), _rest(value, r"^(\+\d{1,3}(?=[ .(-])|)[^@]*()$", "0-9", 10, key))
        .when(whole("date"), _date(value, key))
        .when(whole("ip"), F.when(octets_fit, _ip(value, key)))
        .when(whole("card"), F.when(_passes(_digits(value)), _card(value, key)))
        .when(whole("social"), _rest(value, "^()[^@]*()$", "0-9", 10, key))
        .when(value.rlike("^[0-9a-f]+$"), _rest(value, "^()[^@]*()$", "0-9a-f", 16, key))
        .otherwise(_rest(value, "^(AKIA|)[^@]*()$", "0-9A-Za-z", 36, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms for personal values, and ``n_replaced``, for every document.

    ``key`` is the secret that the permutations depend on. Candidates that aren't valid, such
    as a long number with a wrong check digit, stay as they are. A null text stays null.
    """
    values = lambda pattern: F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda v: F.struct(v.alias("v"), pseudonym(v, key).alias("p")))
    found = _once(_any(F.col("text")), lambda pattern: F.struct(pattern.alias("pattern"), values(pattern).alias("found")))
    replaced = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", found.alias("x")).select("doc_id", "text", "x.pattern", "x.found")

    def joined(between: Column) -> Column:
        parts = F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(F.col("found"), i)["p"], F.get(F.col("found"), i)["v"], F.lit(""))))
        return F.array_join(parts, "")

    text = F.when(F.size("found") > 0, _once(F.split("text", F.col("pattern"), -1), joined)).otherwise(F.col("text"))
    count = F.size(F.filter("found", lambda x: x["p"].isNotNull()))
    return replaced.select("doc_id", text.alias("text"), F.greatest(count, F.lit(0)).cast("long").alias("n_replaced"))
