"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Card numbers, IBANs, phone numbers, IP addresses and dates are found by their shape,
validated, and replaced by another valid value of the same format. A Feistel
network, keyed by a secret, permutes the values of each format, so a value has
the same pseudonym in all documents and two values of a format never share one.
Dates with slashes are the exception: they are read month first where that is a
date and day first otherwise, and two such dates can meet. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
IPV4 = r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])"
#: All eight groups, or a shortened address of the global, local or link range.
IPV6 = (
    r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[23][0-9A-Fa-f]{3}|[Ff][C-Fc-f][0-9A-Fa-f]{2})(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])"
)
#: In one piece, or in groups of four of which those behind the bank's code hold a digit.
IBAN = (
    r"(?<![\w])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
    r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)(?![\w])"
)
PHONE = r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w])"
#: Any other number behind a plus sign.
ABROAD = r"(?<![\w+])\+[1-9][0-9]{0,2}(?:[ ./-]?(?:\([0-9]{1,5}\)|[0-9]{2,12})){1,5}(?![\w])"
CARD = r"(?<![\w])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![\w])"
DATE = r"(?<![\w.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?:(?![\w])|(?=T[0-9]{2}:))"
#: No value begins inside a word, and only e-mail addresses begin with just any letters: most places are passed at once.
ANY = (
    rf"(?<!\w)(?:{EMAIL}|(?=[0-9+(]|[A-Z]{{2}}[0-9]{{2}}|[0-9A-Fa-f]{{1,4}}:)"
    rf"(?:{'|'.join((IPV4, IPV6, IBAN, PHONE, ABROAD, DATE, CARD))}))"
)
#: Dates are permuted within spans of this many days, the first from 1970-01-01; 190 * 192 is about a century.
SPAN = (190, 192)


def keyed_permutation(value: Column, high: Column, low: Column, key: str, kind: Column, rounds: int = 8) -> Column:
    """``value`` (0 to high * low - 1) mapped one to one onto the same range.

    An unbalanced Feistel network: the two halves take turns in being shifted,
    modulo their size, by a keyed SHA-256 of the other.
    """

    def shift(turn: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), kind, turn.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def one_round(s: Column, turn: Column) -> Column:
        first = turn % 2 == 0
        return F.struct(
            F.when(first, (s["x"] + shift(turn, s["y"], high)) % high).otherwise(s["x"]).alias("x"),
            F.when(first, s["y"]).otherwise((s["y"] + shift(turn, s["x"], low)) % low).alias("y"),
        )

    rest = value % low
    start = F.struct(((value - rest) / low).cast("long").alias("x"), rest.cast("long").alias("y"))
    return F.aggregate(F.array(*[F.lit(k) for k in range(rounds)]), start, one_round, lambda s: s["x"] * low + s["y"])


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum: from the right, every second digit is doubled and its digits are added."""
    turned = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(turned, place, F.lit(1)).cast("int")
        twice = 2 * digit
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _fill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""

    def one(place: Column) -> Column:
        mark = F.substring(shape, place, F.lit(1))
        nth = F.length(_digits(F.substring(shape, F.lit(1), place)))
        return F.when(mark.between("0", "9"), F.substring(digits, nth, F.lit(1))).otherwise(mark)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), one), "")


def _permuted_digits(digits: Column, key: str, kind: Column) -> Column:
    """Up to 18 digits mapped one to one onto as many digits."""
    size = F.length(digits)
    low = F.floor(size / 2)
    ten = lambda n: F.pow(F.lit(10.0), n).cast("long")
    new = keyed_permutation(digits.cast("long"), ten(size - low), ten(low), key, F.concat(kind, size.cast("string")))
    return F.lpad(new.cast("string"), size, F.lit("0"))


def _card(text: Column, key: str) -> Column:
    digits = _digits(text)
    new = _permuted_digits(F.left(digits, F.length(digits) - 1), key, F.lit("card"))
    check = (10 - luhn_sum(F.concat(new, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, _fill(text, F.concat(new, check.cast("string")))).otherwise(text)


def _remainder(account: Column) -> Column:
    """An account number, its letters read as 10 to 35, modulo 97."""

    def add(rest: Column, place: Column) -> Column:
        mark = F.substring(account, place, F.lit(1))
        return F.when(mark <= "9", rest * 10 + mark.cast("int")).otherwise(rest * 100 + F.ascii(mark) - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), add)


def _iban(text: Column, key: str) -> Column:
    plain = F.replace(text, F.lit(" "), F.lit(""))
    country, account = F.left(plain, F.lit(2)), F.substring(plain, F.lit(5), F.length(plain))
    digits = _digits(account)
    # Two parts, because up to 30 digits are more than a long holds; the second one's mapping depends on the first.
    head, tail = F.left(digits, F.lit(15)), F.substring(digits, F.lit(16), F.length(digits))
    kind = F.concat(F.lit("iban"), country)
    new = F.concat(
        F.when(head != "", _permuted_digits(head, key, kind)).otherwise(""),
        F.when(tail != "", _permuted_digits(tail, key, F.concat(kind, head))).otherwise(""),
    )
    check = 98 - _remainder(F.concat(_fill(account, new), country, F.lit("00")))
    valid = _remainder(F.concat(account, F.left(plain, F.lit(4)))) == 1
    return F.when(valid, _fill(text, F.concat(F.lpad(check.cast("string"), 2, "0"), new))).otherwise(text)


def _phone(text: Column, key: str) -> Column:
    digits = _digits(text)
    size, half = F.length(digits), F.lit(100_000)
    new = keyed_permutation(F.right(digits, F.lit(10)).cast("long"), half, half, key, F.lit("phone"))
    ten_digits = F.concat(F.left(digits, size - 10), F.lpad(new.cast("string"), 10, "0"))
    # Country codes have up to three digits, and without a separator nothing tells where they end.
    country = F.left(digits, F.lit(3))
    abroad = F.concat(country, _permuted_digits(F.substring(digits, F.lit(4), size), key, F.concat(F.lit("phone"), country)))
    home = ~text.startswith("+") | (digits.startswith("1") & (size == 11))
    return F.when(home, _fill(text, ten_digits)).when(size.between(8, 15), _fill(text, abroad)).otherwise(text)


def _ipv4(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, "[.]"), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p)
    new = keyed_permutation(value, F.lit(65536), F.lit(65536), key, F.lit("ipv4"))
    octets = F.transform(F.array(*[F.lit(k) for k in (24, 16, 8, 0)]), lambda k: F.floor(new / F.pow(F.lit(2.0), k)) % 256)
    return F.when(F.forall(parts, lambda p: p <= 255), F.array_join(octets.cast("array<string>"), ".")).otherwise(text)


def _ipv6(text: Column, key: str) -> Column:
    def groups(part: Column) -> Column:
        return F.filter(F.split(part, ":"), lambda g: g != "")

    before = groups(F.substring_index(text, "::", 1))
    after = F.when(text.contains("::"), groups(F.substring_index(text, "::", -1))).otherwise(F.array().cast("array<string>"))
    missing = F.greatest(F.lit(0), 8 - F.size(before) - F.size(after))
    numbers = F.transform(F.concat(before, F.array_repeat(F.lit("0"), missing), after), lambda g: F.conv(g, 16, 10).cast("long"))

    def add(done: Column, place: Column) -> Column:
        # Each group's mapping depends on those before it, so neighbours in a network stay neighbours.
        network = F.concat(F.lit("ipv6"), F.array_join(F.slice(numbers, F.lit(1), place - 1).cast("array<string>"), ":"))
        new = keyed_permutation(F.element_at(numbers, place.cast("int")), F.lit(256), F.lit(256), key, network)
        return F.concat(done, F.array(F.lower(F.hex(new))))

    new = F.aggregate(F.sequence(F.lit(1), F.lit(8)), F.array().cast("array<string>"), add)
    return F.when(F.size(numbers) == 8, F.array_join(new, ":")).otherwise(text)


def _date(text: Column, key: str) -> Column:
    out = text
    for shape in ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"):
        day = F.unix_date(F.try_to_timestamp(text, F.lit(shape)).cast("date"))
        span, days = SPAN[0] * SPAN[1], F.pmod(day, F.lit(SPAN[0] * SPAN[1]))
        new = keyed_permutation(days.cast("long"), F.lit(SPAN[0]), F.lit(SPAN[1]), key, F.lit("date"))
        new = F.date_format(F.date_from_unix_date((day - days + new).cast("int")), shape)
        out = F.when((out == text) & day.isNotNull() & (day >= -2 * span), new).otherwise(out)
    return out


def _email(text: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(text)), 256)
    number = F.lpad(F.substring(F.conv(F.substring(digest, 1, 15), 16, 10), 1, 12), 12, "0")
    return F.concat(F.lit("user"), number, F.lit("@"), F.substring_index(text, "@", -1))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it is not valid."""
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(found.rlike(r"^[0-9]+([.][0-9]+){3}$"), _ipv4(found, key))
        .when(found.rlike(r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})$"), _date(found, key))
        .when(found.contains(":"), _ipv6(found, key))
        .when(found.rlike("^[A-Z]"), _iban(found, key))
        .when(found.rlike("^([+(]|[0-9]{3}[ .-])"), _phone(found, key))
        .otherwise(_card(found, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values of ``text_col`` replaced, and ``n_found`` and ``n_replaced``.

    Card numbers must pass the Luhn check and IBANs theirs, addresses have parts up
    to 255 and dates must exist; other numbers stay as they are. Phone numbers are
    those written as three, three and four digits, and any of 8 to 15 digits behind
    a plus sign; they keep their country code and punctuation. IPv6 addresses come
    out with all eight groups, IBANs keep their country and letters, dates stay
    within about a century, and the local part of an e-mail address becomes ``user``
    and a keyed number. Null texts stay null with counts of 0, an empty table stays
    empty, and texts are searched whole, however long. Each row is treated by
    itself, so repeated rows stay equal. Input columns named like the two counts
    are replaced.
    """
    text = F.col(text_col)
    # Texts without a digit or an @ are left alone before the long pattern is tried.
    likely = text.rlike(r"[0-9][ .)/-]?[0-9]|@|::")
    none = F.array().cast("array<string>")
    found = F.when(likely, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(none)
    rows = docs.withColumn("n_found", F.coalesce(found, none))
    rows = rows.withColumn("n_replaced", F.transform("n_found", lambda m: pseudonym(m, key)))
    between = F.split(text, ANY, -1)
    pieces = F.zip_with(between, F.col("n_replaced"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.filter(F.zip_with("n_found", "n_replaced", lambda a, b: a != b), lambda x: x)
    return rows.withColumns(
        {
            text_col: F.when(F.size("n_found") > 0, F.array_join(pieces, "")).otherwise(text),
            "n_found": F.size("n_found"),
            "n_replaced": F.size(changed),
        }
    )
