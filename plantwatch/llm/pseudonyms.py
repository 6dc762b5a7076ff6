"""Replace personal data by format-preserving pseudonyms.

Phone, card and network numbers, mail addresses, dates and access keys are found,
validated and permuted within their own format by a keyed Feistel network: halves of
the value take turns in shifting each other.  A permutation gives equal values equal
pseudonyms, so people stay linked across documents, and different values never meet.
Whoever holds the key can undo it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.stored import free_name

ROUNDS = 6

MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
SECRET = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+"
ACCESS_KEY = r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])"
ADDRESS = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])"
DATE = r"(?<![\w-])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]\.[01][0-9]\.(?:19|20)[0-9]{2})(?![\w-]|\.[0-9])"
#: What a phone or card number must not run into: a whole address, date or card behind a space.
_CARD_SHAPE = r"(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
_OTHER = r"(?:(?:[0-9]{1,3}\.){3}[0-9]{1,3}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])"
#: North American numbers have ten digits behind the country code; elsewhere groups vary.
PHONE = (r"(?<![\w+])(?:\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?!\w)"
         rf"|\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)|[0-9]{{1,4}})(?:(?: (?!{_OTHER})|[.-])?[0-9]{{2,4}}){{2}}"
         rf"(?:(?: (?!{_OTHER}|{_CARD_SHAPE})|[.-])?[0-9]{{2,4}}){{0,2}}"
         r"|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?!\w)")
#: A group that no card begins with is a number of its own if a whole card follows.
CARD = (rf"(?<![\w.+-])(?!(?:[0-9]{{1,3}}|[0-9]{{5,12}}|(?:[017-9][0-9]|2[0189])[0-9]{{2}})[ -]{_CARD_SHAPE})"
        r"[0-9](?:[ -]?[0-9]){12,18}(?!\w|[.-][0-9])")
ANY = "|".join((MAIL, SECRET, ACCESS_KEY, ADDRESS, DATE, PHONE, CARD))

#: Dates are permuted among the days from 1900-01-01 to 2099-12-31, inside a square of _SIDE by _SIDE numbers.
_DAYS, _SIDE = 73_049, 271


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _network(left: str, right: str, shift: str, key: str) -> str:
    """Feistel rounds in SQL over a struct ``s`` of two halves; ``shift`` moves half ``{half}`` by ``{by}``."""
    def turn(half: str, by: str) -> str:
        draw = f"sha2(concat({_sql_text(key)}, '|', i, '|', {by}), 256)"
        return shift.format(half=half, draw=draw)
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('l', {left}, 'r', {right}), (s, i) -> "
            f"if(i % 2 = 1, named_struct('l', {turn('s.l', 's.r')}, 'r', s.r), named_struct('l', s.l, 'r', {turn('s.r', 's.l')})))")


def permuted_text(value: str, key: str) -> str:
    """SQL that permutes letters and digits of ``value``, each within its kind; all else stays.

    The kinds are digits, a to f and g to z in either case, so hexadecimal numbers stay so.
    """
    def moved(first: int, count: int) -> str:
        return f"chr({first} + pmod(ascii(c) - {first} + xxhash64({{draw}}, p), {count}))"
    kinds = ((48, 10), (97, 6), (103, 20), (65, 6), (71, 20))
    cases = " ".join(f"when c between '{chr(a)}' and '{chr(a + n - 1)}' then {moved(a, n)}" for a, n in kinds)
    shift = f"array_join(transform(split({{half}}, ''), (c, p) -> case {cases} else c end), '')"
    half = f"length({value}) div 2"
    net = _network(f"left({value}, {half})", f"substr({value}, {half} + 1)", shift, key)
    return f"transform(array({net}), n -> concat(n.l, n.r))[0]"


def permuted_number(value: str, side: int, key: str) -> str:
    """SQL that permutes the numbers from 0 to ``side * side - 1``."""
    shift = f"pmod({{half}} + xxhash64({{draw}}), {side}L)"
    net = _network(f"({value}) div {side}L", f"pmod({value}, {side}L)", shift, key)
    return f"transform(array({net}), n -> n.l * {side}L + n.r)[0]"


def pseudonym(m: str, key: str) -> str:
    """SQL for the pseudonym of a match ``m``; a match that isn't valid stays as it is."""
    octets = f"transform(split({m}, '[.]'), x -> cast(x as bigint))"
    address = f"aggregate({octets}, 0L, (a, x) -> a * 256 + x)"
    dotted = "concat_ws('.', v div 16777216, pmod(v div 65536, 256), pmod(v div 256, 256), pmod(v, 256))"
    # a day that leaves the calendar is permuted on until it comes back to it
    walk = f"aggregate(sequence(1, 12), d, (x, i) -> if(i > 1 and x < {_DAYS}, x, {permuted_number('x', _SIDE, key + '|date')}))"

    def date(pattern: str) -> str:
        day = f"cast(datediff(try_to_timestamp({m}, '{pattern}'), date'1900-01-01') as bigint)"
        return f"coalesce(transform(array({day}), d -> date_format(date_add(date'1900-01-01', cast({walk} as int)), '{pattern}'))[0], {m})"

    # the longest part that is a valid card; what stands behind it is another number
    digits = f"regexp_replace(left({m}, e), '[ -]', '')"
    card_end = (f"slice(filter(sequence(length({m}), 13, -1), e -> substr({m}, e, 1) between '0' and '9' and not substr({m}, e + 1, 1) between '0' and '9' "
                f"and length({digits}) >= 13 and luhn_check({digits})), 1, 1)")
    body = f"concat(left(c, 1), {permuted_text('substr(c, 2, length(c) - 2)', key + '|card')})"
    card = (f"transform(array({body}), b -> concat(b, filter(sequence(0, 9), d -> luhn_check(concat(regexp_replace(b, '[ -]', ''), d)))[0]))[0]")
    secret = r"^(\\w+(?:-\\w+)?\\s*[=:]\\s*[\"\']?)(.*)$"
    country = r"^([+][0-9]{1,3}(?![0-9]))?(.*)$"
    return (f"case when {m} like '%@%' then {permuted_text(m, key + '|mail')} "
            f"when {m} rlike '^A[KS]IA[A-Z0-9]{{16}}$' then concat(left({m}, 4), {permuted_text(f'substr({m}, 5)', key + '|key')}) "
            f"when {m} rlike '[=:]' then concat(regexp_extract({m}, '{secret}', 1), {permuted_text(f'''regexp_extract({m}, '{secret}', 2)''', key + '|secret')}) "
            f"when {m} rlike '^([0-9]{{1,3}}[.]){{3}}[0-9]{{1,3}}$' then if(forall({octets}, x -> x < 256), "
            f"transform(array({permuted_number(address, 65536, key + '|address')}), v -> {dotted})[0], {m}) "
            f"when {m} rlike '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' then {date('yyyy-MM-dd')} "
            f"when {m} rlike '^[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}$' then {date('dd.MM.yyyy')} "
            f"when {m} rlike '^[+(]|^[0-9]{{3}}[.-][0-9]{{3}}[.-][0-9]{{4}}$' then concat(coalesce(regexp_extract({m}, '{country}', 1), ''), "
            f"{permuted_text(f'''regexp_extract({m}, '{country}', 2)''', key + '|phone')}) "
            f"else coalesce(get(transform({card_end}, e -> concat(transform(array(left({m}, e)), c -> {card})[0], substr({m}, e + 1))), 0), {m}) end")


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", into: str = "n_pseudonyms") -> DataFrame:
    """Replace personal data in a text column, and count the replacements in a new last column.

    Found are mail addresses, phone numbers, card numbers with a valid check digit
    (the pseudonym has one too), IPv4 addresses, dates from 1900 to 2099, access keys, and
    passwords and tokens behind their name.  Everything else stays to the letter.  Null
    texts stay null with a count of 0.  All columns and repeated rows stay; if ``into`` is
    taken, underscores are added to its name.
    """
    into = free_name(docs, into)
    text = F.col(text_column)
    parts, found, masked = (free_name(docs, c) for c in ("parts", "found", "masked"))
    # most texts hold neither a digit nor an address, and are not searched further
    worth = text.rlike("[0-9@]")
    changed = F.expr(f"transform(`{found}`, m -> {pseudonym('m', key)})")
    joined = F.expr(f"array_join(zip_with(`{parts}`, `{masked}`, (a, b) -> concat(a, coalesce(b, ''))), '')")
    differ = F.expr(f"cast(size(filter(zip_with(`{found}`, `{masked}`, (a, b) -> a <> b), x -> x)) as bigint)")
    names = [c for c in docs.columns]
    return (docs.withColumn(found, F.when(worth, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))))
            .withColumn(masked, F.when(F.size(found) > 0, changed))
            .withColumn(parts, F.when(F.size(found) > 0, F.split(text, ANY, -1)))
            .withColumn(text_column, F.when(F.col(masked).isNotNull(), joined).otherwise(text))
            .withColumn(into, F.when(F.col(masked).isNotNull(), differ).otherwise(F.lit(0).cast("long")))
            .select(*[F.col(f"`{c}`") for c in names], into))


def pseudonym_key(spark) -> str:
    """The secret in ``spark.plantwatch.pseudonymKey``; without one, a fixed key that only suits trials."""
    return spark.conf.get("spark.plantwatch.pseudonymKey", "for trials only")


def private_documents(spark, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonymize(spark.read.parquet(f"{sf_dir}/documents.parquet"), pseudonym_key(spark))
