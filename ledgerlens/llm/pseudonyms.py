"""Pseudonyms that keep the format of personal data, in Spark SQL functions alone."""

from __future__ import annotations

import os
import secrets
import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
PHONE = r"(?<![\w.,-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?![\w]|[.,-]\d)"
SOCIAL = r"(?<![\w.,-])\d{3}-\d{2}-\d{4}(?![\w]|[.,-]\d)"
DATE = r"(?<![\w.,/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w]|[.,/-]\d)"
OTHERS = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, PHONE))
# All groups of digits in a row, as a card can stand next to other numbers.
GROUP = r"\d++(?!\w|[.,]\d|-\d++(?:\w|[.,]\d))"
CARDS = rf"(?<![\w.,-])(?=\d(?:[ -]?\d){{12}}){GROUP}(?:[ -](?!{OTHERS}){GROUP})*+"
ANY = f"{OTHERS}|{CARDS}"
USUAL = r"^(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})$"

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Stand-ins for digits that begin an area code or an exchange: 0 to 1 and 2 to 9 stay among themselves.
LEADING = ("pq", "ghijklmn")
FIRST_DAY, DAYS = "1900-01-01", (250, 292)
ROUNDS = 8


def _noise(secret: Column, turn: Column, half: Column) -> Column:
    """Keyed digest of one half, as 64 hex digits."""
    return F.sha2(F.concat_ws("|", secret, turn.cast("string"), half.cast("string")), 256)


def _digits(noise: Column, at: Column | int, count: int = 4) -> Column:
    return F.conv(F.substr(noise, F.lit(at) if isinstance(at, int) else at, F.lit(count)), 16, 10).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def permute(characters: Column, secret: Column, alphabets: tuple[str, ...]) -> Column:
    """Permute the strings of one format, given as arrays: every character stays in its alphabet.

    A Feistel network: each round shifts one half by a keyed digest of the other, so
    no two values get the same pseudonym. Characters in no alphabet stay.
    """
    size = F.size(characters)
    middle = F.floor(size / 2).cast("int")
    start = F.struct(F.slice(characters, F.lit(1), middle).alias("a"), F.slice(characters, middle + 1, size - middle).alias("b"))

    def shift(letter: Column, k: Column, noise: Column) -> Column:
        result = letter
        for alphabet in alphabets:
            place = F.position(letter, F.lit(alphabet))
            moved = F.pmod(place - 1 + _digits(noise, F.pmod(k, F.lit(16)) * 4 + 1), F.lit(len(alphabet)))
            result = F.when(place > 0, F.substr(F.lit(alphabet), (moved + 1).cast("int"), F.lit(1))).otherwise(result)
        return result

    def turn(state: Column, number: Column) -> Column:
        noise = _noise(secret, number, F.array_join(state["b"], ""))
        shifted = let(noise, lambda n: F.transform(state["a"], lambda letter, k: shift(letter, k, n)))
        return F.struct(state["b"].alias("a"), shifted.alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def digits_of(value: Column) -> Column:
    """The digits of a number without its layout, as an array."""
    return F.split(F.regexp_replace(value, r"\D", ""), "")


def laid_out(digits: Column, layout: Column) -> Column:
    """``digits`` in place of those of ``layout``, whose other characters stay."""
    start = F.struct(F.lit(0).alias("k"), F.lit("").alias("text"))

    def put(done: Column, letter: Column) -> Column:
        digit = letter.between("0", "9")
        return F.struct((done["k"] + digit.cast("int")).alias("k"),
                        F.concat(done["text"], F.when(digit, F.get(digits, done["k"])).otherwise(letter)).alias("text"))

    return F.aggregate(F.split(layout, ""), start, put, lambda done: done["text"])


def permute_pair(high: Column, low: Column, secret: Column, sizes: tuple[int, int],
                 finish: Callable[[Column, Column], Column]) -> Column:
    """Permute the pairs below ``sizes``: rounds in turn add a digest of one part to the other.

    Returns ``finish`` of the new pair.
    """
    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))

    def turn(state: Column, number: Column) -> Column:
        even = number % 2 == 0
        noise = _digits(_noise(secret, number, F.when(even, state["b"]).otherwise(state["a"])), 1, 12)
        return F.struct(F.when(even, F.pmod(state["a"] + noise, F.lit(sizes[0]))).otherwise(state["a"]).alias("a"),
                        F.when(even, state["b"]).otherwise(F.pmod(state["b"] + noise, F.lit(sizes[1]))).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: finish(s["a"], s["b"]))


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of digits from the right, where those at places of parity ``doubled`` count double."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substr(F.reverse(digits), k, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(k % 2 == doubled, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _email(value: Column, secret: Column) -> Column:
    """An address; capitals don't matter to its pseudonym and stay where they are."""
    letters = permute(F.split(F.lower(value), ""), secret, (LOWER, DIGITS))
    return F.array_join(F.zip_with(F.split(value, ""), letters, lambda old, new: F.when(old.between("A", "Z"), F.upper(new)).otherwise(new)), "")


def _number(value: Column, secret: Column) -> Column:
    """A phone or identity number; the country code, the layout and the kind of leading digits stay."""
    code = F.regexp_extract(value, r"^(?:\+\d{1,3}[ .-]?)?", 0)
    marks = "".join(LEADING)
    marked = F.transform(digits_of(F.substr(value, F.length(code) + 1)),
                         lambda digit, k: F.when(k.isin(0, 3), F.translate(digit, DIGITS, marks)).otherwise(digit))
    new = F.transform(permute(marked, secret, (DIGITS, *LEADING)), lambda digit: F.translate(digit, marks, DIGITS))
    return F.concat(code, let(new, lambda digits: laid_out(digits, F.substr(value, F.length(code) + 1))))


def _card(value: Column, secret: Column) -> Column:
    """A card number that passes its check digit; its issuer digit and layout stay and so does the check."""
    def checked(digits: Column) -> Column:
        body = F.concat(F.slice(digits, 1, 1), permute(F.slice(digits, F.lit(2), F.size(digits) - 2), secret, (DIGITS,)))
        return let(body, lambda b: F.concat(b, F.array(F.pmod(-_luhn_sum(F.array_join(b, ""), 1), F.lit(10)).cast("string"))))

    return let(let(digits_of(value), checked), lambda digits: laid_out(digits, value))


def _cards(value: Column, secret: Column) -> Column:
    """Replace the cards in a row of digit groups; returns the text and an empty string for each card.

    A card begins and ends with a group. Usual layouts go first, then longer numbers. Groups of one or
    two digits belong to a card only if it is the whole row, as they are mostly counts and dates.
    """
    # Inside a lambda the groups are worked out once and not at each use.
    groups = F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0))
    return F.transform(F.array(groups), lambda found: _cards_of(value, found, secret))[0]


def _cards_of(value: Column, groups: Column, secret: Column) -> Column:
    def span(start: Column, count: Column) -> Column:
        text = F.regexp_replace(F.array_join(F.slice(groups, start, count), ""), "[ -]$", "")
        return F.struct((~text.rlike(USUAL)).cast("int").alias("rank"), (-F.length(F.regexp_replace(text, "[ -]", ""))).alias("size"),
                        start.alias("start"), count.alias("count"), text.alias("text"))

    def valid(s: Column) -> Column:
        return (s["size"].between(-19, -13) & ((s["text"] == value) | s["text"].rlike(r"^\d{3,}(?:[ -]\d{3,})*$"))
                & (_luhn_sum(F.regexp_replace(s["text"], "[ -]", ""), 0) % 10 == 0))

    last = F.size(groups)
    spans = F.flatten(F.transform(F.sequence(F.lit(1), last), lambda k: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(19), last - k + 1)), lambda n: span(k, n))))
    none = F.array().cast("array<struct<rank:int,size:int,start:int,count:int,text:string>>")

    def accept(taken: Column, s: Column) -> Column:
        free = ~F.exists(taken, lambda t: (t["start"] < s["start"] + s["count"]) & (s["start"] < t["start"] + t["count"]))
        return F.when(free, F.concat(taken, F.array(s))).otherwise(taken)

    def written(taken: Column) -> Column:
        """The text from the end of one card to the end of the next, for each, and what follows the last."""
        placed = F.array_sort(F.transform(taken, lambda t: F.struct(t["start"], t["count"], t["text"])))
        groups_from = lambda start, end: F.array_join(F.slice(groups, start, end - start), "")

        def upto(cards: Column) -> Column:
            end = lambda card: F.coalesce(card["start"] + card["count"], F.lit(1))
            before = lambda k: end(F.get(cards, k - 1))
            pieces = F.transform(cards, lambda card, k: F.concat(
                groups_from(before(k), card["start"]), _card(card["text"], secret),
                F.regexp_extract(F.get(groups, card["start"] + card["count"] - 2), "[ -]?$", 0)))
            rest = groups_from(before(F.size(cards)), last + 1)
            return F.concat(F.array(F.concat(F.array_join(pieces, ""), rest)), F.transform(cards, lambda card: F.lit("")))

        return let(placed, upto)

    return F.aggregate(F.array_sort(F.filter(spans, valid)), none, accept, written)


def _address(value: Column, secret: Column) -> Column:
    def part(k: int) -> Column:
        return F.get(F.split(value, r"\."), F.lit(k)).cast("long")

    def written(high: Column, low: Column) -> Column:
        parts = (F.floor(high / 256), high % 256, F.floor(low / 256), low % 256)
        return F.concat_ws(".", *(p.cast("string") for p in parts))

    return permute_pair(part(0) * 256 + part(1), part(2) * 256 + part(3), secret, (65536, 65536), written)


def _date(value: Column, secret: Column) -> Column:
    """A calendar date of the 200 years from 1900 becomes another; other dates stay."""
    return (F.when(F.contains(value, F.lit("-")), _date_in(value, secret, "yyyy-MM-dd"))
            .when(F.contains(value, F.lit("/")), _date_in(value, secret, "dd/MM/yyyy"))
            .otherwise(_date_in(value, secret, "dd.MM.yyyy")))


def _date_in(value: Column, secret: Column, form: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    day = F.date_diff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first)
    moved = permute_pair(F.floor(day / DAYS[1]), day % DAYS[1], secret, DAYS,
                         lambda high, low: F.date_format(F.date_add(first, (high * DAYS[1] + low).cast("int")), form))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), moved).otherwise(value)


def pseudonym(value: Column, secret: Column) -> Column:
    """The pseudonym of one value, then an empty string for each card in it; what fails its check stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(F.contains(value, F.lit("@")), F.array(_email(value, secret)))
            .when(whole(ADDRESS), F.array(_address(value, secret)))
            .when(whole(DATE), F.array(_date(value, secret)))
            .when(whole(SOCIAL) | whole(PHONE), F.array(_number(value, secret)))
            .otherwise(_cards(value, secret)))


def pseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace personal data in whole texts by keyed pseudonyms of the same format.

    E-mail addresses, IPv4 addresses, phone and social security numbers, payment
    cards that pass their check digit and calendar dates are permuted within
    their format: a card stays a valid card, a date a real date. Under one
    ``secret`` equal values become equal pseudonyms in every document, and
    different values different ones, so links between documents stay. A number in another
    layout, or an address in other case, is still the same value.

    Everything else in a text stays, NULL and empty text too. Returns all columns of
    ``docs`` with ``text`` replaced, and ``n_replaced``, the number of values changed.
    """
    key = F.lit(secret)
    body = F.col(text)
    # Most texts hold neither a digit nor an @ and skip the search.
    private = body.rlike("[0-9@]")
    values = F.transform(F.regexp_extract_all(body, F.lit(ANY), F.lit(0)), lambda value: F.struct(value.alias("old"), pseudonym(value, key).alias("new")))

    def merged(found: Column) -> Column:
        # Between the values stands one piece of text more than there are values.
        text_of = F.array_join(F.zip_with(F.split(body, ANY, -1), found, lambda before, v: F.concat(before, F.coalesce(v["new"][0], F.lit("")))), "")
        changes = F.transform(found, lambda v: F.when(v["old"] == v["new"][0], 0).otherwise(F.greatest(F.size(v["new"]) - 1, F.lit(1))))
        return F.struct(text_of.alias("text"), F.aggregate(changes, F.lit(0), lambda total, n: total + n).cast("long").alias("changed"))

    # All columns of the table go in a struct, so none can clash with a helper.
    columns = docs.drop("n_replaced").columns
    rows = docs.select(F.struct(*columns).alias("row"), F.when(private, let(values, merged)).alias("new"))
    kept = [F.coalesce("new.text", F.col("row")[text]).alias(text) if name == text else F.col("row")[name].alias(name) for name in columns]
    return rows.select(*kept, F.coalesce("new.changed", F.lit(0)).cast("long").alias("n_replaced"))


def run_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise all documents under the secret in ``PSEUDONYM_SECRET``, or else one drawn for this run."""
    secret = os.environ.get("PSEUDONYM_SECRET")
    if not secret:
        warnings.warn("PSEUDONYM_SECRET is not set: pseudonyms of this run won't match those of others")
        secret = secrets.token_hex(32)
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), secret)
