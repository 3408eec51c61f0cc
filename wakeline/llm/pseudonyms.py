"""Format-preserving pseudonyms for personal data in text.

Numbers and dates that prove valid are permuted within their own format by a
keyed Feistel network: a card number becomes another valid card number, a date
another date. Equal values get equal pseudonyms in all documents, and different
values different ones. Everything runs as native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How card numbers are written: in fours, as 4-6-5 or 4-6-4, or in fours with three digits at the end.
CARDS = (
    r"[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{4,5}(?![0-9])",
    r"[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{3}(?![0-9])",
)
#: Stands for the valid card numbers of a text.
VALID = "<cards>"
#: What may be personal data, in the order in which it is tried at each place of a text.
#: A phone number ends before a card; 13 or 14 digits after a country code are still a phone number.
FORMATS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24}",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}(?!(?=(?:[ .-]?[0-9]){15})[ .-]?" + VALID + r")[ .-]?\(?[0-9]{2,4}\)?"
    r"(?:(?![ .-]?" + VALID + r")[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "date": r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "day_first": r"(?<![0-9/])[0-9]{2}/[0-9]{2}/[0-9]{4}(?![0-9/])",
    "card": VALID,
}
ANY = "|".join(FORMATS.values())
#: Texts without any of these characters hold none of the formats.
SIGNS = "[0-9@]"
ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31, and their two factors.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (17, 4297)


def _feistel(value: str, left: str, right: str, key: str, purpose: str) -> str:
    """A keyed permutation of the whole numbers below ``left * right``, as SQL.

    Each round replaces one half by itself plus a keyed hash of the other half,
    within its own range, which can always be undone.
    """
    mixed = f"cast(conv(substr(sha2(concat('{key}:{purpose}:', i, ':', s.r), 256), 1, 15), 16, 10) as bigint)"
    half = f"if(i % 2 = 1, {left}, {right})"
    return f"""aggregate(sequence(1, {ROUNDS}),
        named_struct('l', {value} div ({right}), 'r', {value} % ({right})),
        (s, i) -> named_struct('l', s.r, 'r', (s.l + {mixed}) % ({half})),
        s -> s.l * ({right}) + s.r)"""


def _digits(digits: str, key: str, purpose: str) -> str:
    """Permutes the numbers of as many digits (2 to 36), as SQL; more than 18 digits in two halves."""
    n = "length(d)"
    number = _feistel(
        "cast(d as bigint)", f"cast(pow(10, {n} div 2) as bigint)", f"cast(pow(10, {n} - {n} div 2) as bigint)",
        key, purpose,
    )
    halves = f"transform(array({digits}), d -> if({n} > 18, array(left(d, {n} div 2), substr(d, {n} div 2 + 1)), array(d)))[0]"
    return f"array_join(transform({halves}, d -> lpad(cast({number} as string), {n}, '0')), '')"


def _fill(shape: str, digits: str) -> str:
    """Puts new digits in the places of the old ones, as SQL."""
    return f"""array_join(transform(sequence(1, length({shape})), p -> if(substr({shape}, p, 1) between '0' and '9',
        substr({digits}, length(regexp_replace(substr({shape}, 1, p), '[^0-9]', '')), 1), substr({shape}, p, 1))), '')"""


def _pseudonym(key: str) -> str:
    """The pseudonym of one match ``m``, or ``m`` itself where it isn't valid, as SQL."""
    plain = "regexp_replace(m, '[^0-9]', '')"
    payload = f"substr({plain}, 1, length({plain}) - 1)"
    card = f"""element_at(transform(array({_digits(payload, key, 'card')}),
        p -> concat(p, filter(sequence(0, 9), c -> luhn_check(concat(p, c)))[0])), 1)"""
    country = "regexp_extract(m, '^[+][0-9]{1,3}', 0)"
    national = f"substr(m, length({country}) + 1)"
    phone = f"concat({country}, {_fill(national, _digits(f'''regexp_replace({national}, '[^0-9]', '')''', key, 'phone'))})"
    octets = "cast(split(m, '[.]') as array<int>)"
    number = f"aggregate({octets}, 0L, (n, o) -> n * 256 + o)"
    address = f"""element_at(transform(array({_feistel(number, '65536L', '65536L', key, 'address')}),
        n -> concat_ws('.', n div 16777216, n div 65536 % 256, n div 256 % 256, n % 256)), 1)"""

    def date(pattern: str) -> tuple[str, str]:
        day = f"cast(try_to_timestamp(m, '{pattern}') as date)"
        number = f"cast(datediff({day}, date'{FIRST_DAY}') as bigint)"
        moved = _feistel(number, *(f"{f}L" for f in DAY_FACTORS), key, "date")
        return f"{day} between date'{FIRST_DAY}' and date'2099-12-31'", f"date_format(date_add(date'{FIRST_DAY}', cast({moved} as int)), '{pattern}')"

    iso_valid, iso = date("yyyy-MM-dd")
    day_valid, day = date("dd/MM/yyyy")
    hashed = f"sha2(concat('{key}:', m), 256)"
    secret = f"""substr(transform(array({hashed}), h -> concat(h, array_join(transform(
        sequence(1, length(m) div 64), i -> sha2(concat(h, ':', i), 256)), '')))[0], 1, length(m))"""
    return f"""case
        when m like '%@%' then concat(substr({hashed}, 1, 12), '@', substr({hashed}, 13, 8), '.invalid')
        when m rlike '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' then if({iso_valid}, {iso}, m)
        when m rlike '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$' then if({day_valid}, {day}, m)
        when m rlike '^[0-9]+[.]' then if(forall({octets}, o -> o <= 255), {address}, m)
        when m like '+%' then {phone}
        when length({plain}) between 13 and 19 and luhn_check({plain}) and m rlike '^[0-9 -]+$' then {_fill('m', card)}
        when m rlike '^[0-9A-F]{{32,}}$' then upper({secret})
        when m rlike '^[0-9a-f]{{32,}}$' then {secret}
        else m end"""


def _formats(text: Column) -> Column:
    """The pattern of all formats in ``text``, where only valid card numbers count as cards.

    The check digit is tested wherever a group of digits starts, so digits
    before a card don't hide it.
    """
    written = F.concat(*(F.regexp_extract_all(text, F.lit(f"(?<![0-9+])(?=({card}))[0-9]"), F.lit(1)) for card in CARDS))
    valid = F.filter(F.array_distinct(written), lambda c: F.call_function("luhn_check", F.regexp_replace(c, "[^0-9]", "")))
    cards = F.concat(F.lit("(?<![0-9+])(?:"), F.array_join(valid, "|"), F.lit(")(?![0-9])"))
    none = F.lit(ANY.replace(VALID, "(?!)"))
    return F.when(text.rlike("|".join(CARDS)) & (F.size(valid) > 0), F.replace(F.lit(ANY), F.lit(VALID), cards)).otherwise(none)


def pseudonymize(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replaces personal data in ``column`` by pseudonyms and adds ``n_replaced``, how many.

    Card numbers must pass their check digit (of overlapping ones the first counts), dates must exist (1900 to 2099)
    and Internet addresses have four numbers up to 255; other digits stay as
    they are. Phone numbers keep their country code. E-mail addresses and
    long hexadecimal secrets become keyed hashes. ``key`` (letters and digits)
    chooses the permutation. NULL stays NULL, with 0 replaced. An ``n_replaced`` of the
    input is overwritten.
    """
    if not key.isalnum():
        raise ValueError("the key must consist of letters and digits")
    text = F.col(column)
    found = documents.withColumn("n_replaced", F.when(text.rlike(SIGNS), _formats(text)))
    formats = F.col("n_replaced")
    matches = F.struct(F.split(text, formats).alias("around"), F.regexp_extract_all(text, formats, F.lit(0)).alias("old"))
    found = found.withColumn("n_replaced", F.when(F.regexp_like(text, formats), matches))
    renewed = F.expr(f"transform(n_replaced.old, m -> {_pseudonym(key)})")
    found = found.withColumn("n_replaced", F.col("n_replaced").withField("new", renewed))
    pairs = "transform(n_replaced.around, (t, i) -> array(t, coalesce(get(n_replaced.new, i), '')))"
    joined = F.expr(f"array_join(flatten({pairs}), '')")
    changed = F.expr("size(filter(n_replaced.new, (m, i) -> m != n_replaced.old[i]))")
    return found.withColumns({
        column: F.when(F.col("n_replaced").isNull(), text).otherwise(joined),
        "n_replaced": F.when(F.col("n_replaced").isNull(), 0).otherwise(changed).cast("long"),
    })
