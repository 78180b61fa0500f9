"""Format-preserving pseudonyms for personal data.

Mail addresses, phone numbers, payment card numbers, IPv4 addresses and dates
are replaced by others of the same format.  Each replacement is a keyed
permutation of all values of that format, built as a Feistel network: the value
is cut in two, and each half in turn is shifted by a keyed hash of the other.
So equal values get equal pseudonyms in every document, different values stay
different, and whoever has the key can undo it.  Everything is built from SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9]|\.[0-9])"
PHONE = r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ -]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{4}(?![0-9])"
CARD = r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4})(?![0-9A-Za-z])"
PERSONAL = "|".join((MAIL, DATE, ADDRESS, PHONE, CARD))

ROUNDS = 8
CYCLE_DAYS = 146097
"""Days of the calendar's 400-year cycle: 189 * 773."""


def keyed(key: str, round_: Column, half: Column) -> Column:
    """A non-negative 63-bit hash of one half, different for every key and round."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), round_.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def network(left: Column, right: Column, shift) -> tuple[Column, Column]:
    """Run the rounds; ``shift(round, moved, other)`` moves one half by the other."""

    def step(state: Column, round_: Column) -> Column:
        return F.struct(state["right"].alias("left"), shift(round_, state["left"], state["right"]).alias("right"))

    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("left"), right.alias("right")), step)
    return done["left"], done["right"]


def permute_numbers(left: Column, right: Column, sizes: tuple[int, int], key: str) -> tuple[Column, Column]:
    """Permute pairs of numbers below ``sizes``."""

    def shift(round_: Column, moved: Column, other: Column) -> Column:
        size = F.when(round_ % 2 == 1, F.lit(sizes[0])).otherwise(F.lit(sizes[1]))
        return (moved + keyed(key, round_, other)) % size

    return network(left.cast("long"), right.cast("long"), shift)


def permute_text(value: Column, key: str) -> Column:
    """Permute strings whose digits, small and capital letters stay such; all
    other characters stay as they are."""

    def shift(round_: Column, moved: Column, other: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), round_.cast("string"), other), 512)

        def turn(char: Column, place: Column) -> Column:
            code = F.ascii(char)
            by = F.conv(F.substring(stream, (place % 42) * 3 + 1, F.lit(3)), 16, 10).cast("int") + place
            digit, small, capital = (F.char(F.lit(first) + (code - first + by) % size) for first, size in ((48, 10), (97, 26), (65, 26)))
            return F.when(char.rlike("[0-9]"), digit).when(char.rlike("[a-z]"), small).when(char.rlike("[A-Z]"), capital).otherwise(char)

        return F.when(moved == "", moved).otherwise(F.array_join(F.transform(F.split(moved, ""), turn), ""))

    half = F.floor(F.length(value) / 2).cast("int")
    left, right = network(value.substr(F.lit(1), half), value.substr(half + 1, F.length(value)), shift)
    return F.concat(left, right)


def with_digits(value: Column, digits: Column) -> Column:
    """The value with its digits replaced by others, in order."""

    def put(digits: Column) -> Column:
        def step(state: Column, char: Column) -> Column:
            number = char.rlike("[0-9]")
            new = F.when(number, digits.substr(state["at"] + 1, F.lit(1))).otherwise(char)
            return F.struct((state["at"] + number.cast("int")).alias("at"), F.concat(state["out"], new).alias("out"))

        return F.aggregate(F.split(value, ""), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda state: state["out"])

    # As an array's only element, the new digits are worked out once.
    return F.transform(F.array(digits), put)[0]


def card_pseudonym(card: Column, key: str) -> Column:
    """Of a card's digits: keeps the first and ends in the right check digit."""
    moved = F.concat(card.substr(1, 1), permute_text(card.substr(F.lit(2), F.length(card) - 2), key))
    digits = F.regexp_replace(moved, "[^0-9]", "")
    fitting = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(digits, d.cast("string"))))
    return F.concat(moved, F.get(fitting, F.lit(0)).cast("string"))


def address_pseudonym(address: Column, key: str) -> Column:
    parts = F.transform(F.split(address, r"\."), lambda p: p.cast("int"))
    left, right = permute_numbers(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key)
    return F.concat_ws(".", F.floor(left / 256), left % 256, F.floor(right / 256), right % 256)


def date_pseudonym(date: Column, key: str) -> Column:
    """Another day of the same 400 years, counted from 1600, 2000 and so on."""
    day = F.datediff(date, F.lit("2000-01-01").cast("date"))
    cycle, place = F.floor(day / CYCLE_DAYS), F.pmod(day, F.lit(CYCLE_DAYS))
    left, right = permute_numbers(F.floor(place / 773), place % 773, (189, 773), key)
    return F.date_add(F.lit("2000-01-01").cast("date"), (cycle * CYCLE_DAYS + left * 773 + right).cast("int")).cast("string")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a matched value, or the value itself if it is not a
    valid one: dates must exist, address parts stay below 256, and card numbers
    have a right check digit."""
    date = F.try_to_date(value, "yyyy-MM-dd")
    octets = F.forall(F.split(value, r"\."), lambda p: p.try_cast("int") < 256)
    name = F.regexp_extract(value, r"^(.*)(\.[A-Za-z]+)$", 1)
    prefix = F.regexp_extract(value, r"^(\+[0-9]{1,3}[ -]?)?", 1)
    number = value.substr(F.length(prefix) + 1, F.length(value))
    digits = F.regexp_replace(number, "[^0-9]", "")
    phone = F.concat(prefix, with_digits(number, permute_text(digits, key)))
    return (
        F.when(value.contains("@"), F.concat(permute_text(name, key), value.substr(F.length(name) + 1, F.length(value))))
        .when(value.rlike(f"^{DATE}$"), F.when(date.isNotNull(), date_pseudonym(date, key)).otherwise(value))
        .when(value.rlike(f"^{ADDRESS}$"), F.when(octets, address_pseudonym(value, key)).otherwise(value))
        .when(value.rlike(f"^{PHONE}$"), phone)
        .when(F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")), with_digits(value, card_pseudonym(F.regexp_replace(value, "[ -]", ""), key)))
        .otherwise(value)
    )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and count the replaced values in
    ``n_replaced``.

    Cards and phone numbers get the same digits however they are separated.

    A null text stays null with count 0.  All other columns stay, except that
    one named ``n_replaced`` is overwritten.  Repeated rows stay equal."""
    value = F.col(text)
    found = value.rlike(PERSONAL)
    pairs = F.transform(
        F.regexp_extract_all(value, F.lit(PERSONAL), F.lit(0)), lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new"))
    )
    return (
        docs.withColumn("n_replaced", F.when(found, pairs))
        .withColumn(
            text,
            F.when(F.col("n_replaced").isNull(), value).otherwise(
                F.array_join(F.zip_with(F.split(value, PERSONAL, -1), "n_replaced", lambda gap, m: F.concat(gap, F.coalesce(m["new"], F.lit("")))), "")
            ),
        )
        .withColumn("n_replaced", F.coalesce(F.size(F.filter("n_replaced", lambda m: m["old"] != m["new"])), F.lit(0)))
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str = "change-me") -> DataFrame:
    """All ``documents`` with personal data replaced under ``key``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return replace_personal_data(docs.select("doc_id", "text"), key)
