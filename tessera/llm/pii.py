"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

Numbers and dates are permuted within their own format by a keyed Feistel network: its rounds add a
keyed digest of one half to the other, which can be undone, so different values never share a
pseudonym, and equal values stay linked across documents however they are punctuated. What makes a
value valid is kept: check digits, octets up to 255, days that exist. Names of mailboxes and long
hexadecimal keys become keyed digests. Everything runs as SQL functions; a text without a finding is
returned as it is.

| found | kept | replaced |
|---|---|---|
| card and account numbers, 13 to 19 digits | length, separators, (in)valid check digit | the other digits |
| telephone numbers with country code | country code, layout | the other digits |
| telephone numbers without it: 3-3-4 digits, or an area code in brackets or with a leading 0 | layout | all digits |
| social security numbers, 3-2-4 digits | layout | all digits |
| IPv4 addresses | being an address | all octets |
| dates from 1800 to 2199, year first or last | layout, being a date, day up to 12 or above | the day |
| mail addresses | domain | mailbox |
| keys of 32 to 64 hexadecimal digits | length, capitals | all digits |

With the year last, the day is read first, or second where only that gives a date. Days above 12 stay above
12, so a pseudonym is read in the same order as its date.

Defined results: a null text stays null with no findings, invalid dates and addresses stay as they are,
repeated rows get the same pseudonyms, existing columns with the names of result columns are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import load_table

ROUNDS = 8  # even, so that both halves end at their own size
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PATTERNS = {
    "mail": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "phone": r"\+[0-9]{1,3}[ -]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])",
    "address": rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
    "date": r"(?<![0-9])(?:(?:18|19|20|21)[0-9]{2}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\2(?:18|19|20|21)[0-9]{2})(?![0-9])",
    "security": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "key": r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
    "number": r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])",
    # After the longer numbers, which can start alike.
    "national phone": r"""(?:\(?[0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[0-9]{3}(?<gap>[ .-])[0-9]{3}\k<gap>[0-9]{4}
        |(?:\(?0[1-9][0-9]{0,3}\)[ ]?|0[1-9][0-9]{1,3}[ /-])[0-9]{3,4}[ -]?[0-9]{3,4}
        |0[1-9](?<pair>[ .-])[0-9]{2}(?:\k<pair>[0-9]{2}){3})(?![0-9])""".replace("\n        ", ""),
}
# Findings start where no letter or digit stands before, and hold a digit or an @.
ANY = f"(?<![A-Za-z0-9])(?:{'|'.join(PATTERNS.values())})"
SOME = "[0-9@]"
# 400 years have 240 * 240 days up to the 12th of a month and 9 * 9833 later ones, so a day is a pair of numbers below these.
_EARLY, _LATE = (240, 240), (9, 9833)


def _kind(found: str) -> str:
    """SQL for the kind of a finding, by the signs that only one kind has."""
    return f"""CASE WHEN contains({found}, '@') THEN 'mail' WHEN startswith({found}, '+') THEN 'phone'
        WHEN {found} RLIKE '^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$' THEN 'address'
        WHEN {found} RLIKE '^[0-9]{{4}}[-/.][0-9]{{2}}[-/.][0-9]{{2}}$' THEN 'year first'
        WHEN {found} RLIKE '^[0-9]{{2}}[-/.](1[3-9]|[23][0-9])[-/.][0-9]{{4}}$' THEN 'year last, month first'
        WHEN {found} RLIKE '^[0-9]{{2}}[-/.][0-9]{{2}}[-/.][0-9]{{4}}$' THEN 'year last'
        WHEN {found} RLIKE '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' THEN 'security'
        WHEN {found} RLIKE '^[0-9A-Fa-f]{{32,64}}$' THEN 'key'
        WHEN length(regexp_replace({found}, '[^0-9]', '')) < 13 THEN 'national phone' ELSE 'number' END"""


_BODY = """CASE f.kind WHEN 'phone' THEN regexp_replace(regexp_replace(f.found, '^[+][0-9]{1,3}(?=[ (-])|^[+][0-9]', ''), '[^0-9]', '')
    WHEN 'number' THEN left(regexp_replace(f.found, '[^0-9]', ''), length(regexp_replace(f.found, '[^0-9]', '')) - 1)
    WHEN 'security' THEN regexp_replace(f.found, '[^0-9]', '') WHEN 'national phone' THEN regexp_replace(f.found, '[^0-9]', '')
    WHEN 'year first' THEN CAST(try_to_date(regexp_replace(f.found, '[/.]', '-'), 'yyyy-MM-dd') AS STRING)
    WHEN 'year last' THEN CAST(try_to_date(regexp_replace(f.found, '[/.]', '-'), 'dd-MM-yyyy') AS STRING)
    WHEN 'year last, month first' THEN CAST(try_to_date(regexp_replace(f.found, '[/.]', '-'), 'MM-dd-yyyy') AS STRING) END"""


def _power(digits: str) -> str:
    return f"CAST(rpad('1', {digits} + 1, '0') AS BIGINT)"


def _halves() -> str:
    """SQL for the two halves of a finding's body and the size of each half's range."""
    octet = lambda i: f"CAST(split_part(f.found, '.', {i}) AS BIGINT)"
    low = "length(f.body) - length(f.body) div 2"
    struct = "named_struct('a', CAST({} AS BIGINT), 'b', CAST({} AS BIGINT), 'ma', CAST({} AS BIGINT), 'mb', CAST({} AS BIGINT))"
    day = "CAST(f.body AS DATE)"
    month = f"((year({day}) - 1800) * 12 + month({day}) - 1)"
    early, late = f"({month} * 12 + day({day}) - 1)", f"(datediff({day}, DATE'1800-01-01') - ({month} + 1) * 12)"
    early, late = (struct.format(f"{n} div {parts[1]}", f"{n} % {parts[1]}", *parts) for n, parts in ((early, _EARLY), (late, _LATE)))
    address = struct.format(f"{octet(1)} * 256 + {octet(2)}", f"{octet(3)} * 256 + {octet(4)}", 65536, 65536)
    digits = struct.format("left(f.body, length(f.body) div 2)", f"right(f.body, {low})", _power("length(f.body) div 2"), _power(f"({low})"))
    return f"""CASE WHEN f.kind = 'address' THEN {address} WHEN f.body IS NULL THEN NULL
        WHEN f.kind LIKE 'year%' THEN if(day({day}) <= 12, {early}, {late}) ELSE {digits} END"""


def _permuted(key: str) -> str:
    digest = f"substr(sha2(concat_ws(':', {key}, f.class, i, s.ma, s.mb, s.b), 256), 1, 14)"
    step = f"named_struct('a', s.b, 'b', pmod(s.a + CAST(conv({digest}, 16, 10) AS BIGINT), s.ma), 'ma', s.mb, 'mb', s.ma)"
    return f"aggregate(sequence(1, {ROUNDS}), f.half, (s, i) -> {step})"


def _check_digit(digits: str) -> str:
    """SQL for the digit that completes a number to a valid one (Luhn)."""
    doubled = f"CAST(substr({digits}, length({digits}) - i, 1) AS INT) * (2 - i % 2)"
    return f"pmod(-aggregate(sequence(0, length({digits}) - 1), 0L, (t, i) -> t + ({doubled}) div 10 + ({doubled}) % 10), 10)"


_DIGITS = """concat(lpad(CAST(f.new.a AS STRING), length(f.body) div 2, '0'),
    lpad(CAST(f.new.b AS STRING), length(f.body) - length(f.body) div 2, '0'))"""
_NTH = "CAST(f.new.a * f.new.mb + f.new.b AS INT)"
_FIRST = "add_months(DATE'1800-01-01', {})"
# The month of a late day is next to where it would be if all months were equally long.
_GUESS = f"CAST({_NTH} * 4800L div {_LATE[0] * _LATE[1]} AS INT)"
_MONTH = f"""array_max(filter(sequence({_GUESS} - 1, {_GUESS} + 1),
    m -> datediff({_FIRST.format('m')}, DATE'1800-01-01') - m * 12 <= {_NTH}))"""
_DAY = f"""if(f.new.ma = {_EARLY[0]}, date_add({_FIRST.format(f'CAST({_NTH} div 12 AS INT)')}, {_NTH} % 12),
    date_add(DATE'1800-01-01', {_NTH} + ({_MONTH} + 1) * 12))"""
# A number keeps the difference between its last digit and the one that would make it valid.
_OUT = f"""CASE f.kind WHEN 'year first' THEN date_format({_DAY}, 'yyyyMMdd') WHEN 'year last' THEN date_format({_DAY}, 'ddMMyyyy')
    WHEN 'year last, month first' THEN date_format({_DAY}, 'MMddyyyy')
    WHEN 'number' THEN concat(f.digits, pmod({_check_digit('f.digits')} + CAST(right(f.found, 1) AS INT) - {_check_digit('f.body')}, 10))
    ELSE f.digits END"""
_SKIPPED = "CASE f.kind WHEN 'phone' THEN length(regexp_extract(f.found, '^([+][0-9]{1,3}(?=[ (-])|[+][0-9])', 1)) ELSE 0 END"
# The new digits in the places of the old ones.
_LAYOUT = """aggregate(split(substr(f.found, f.skipped + 1), ''), named_struct('out', left(f.found, f.skipped), 'n', 1), (s, c) ->
    CASE WHEN c BETWEEN '0' AND '9' THEN named_struct('out', concat(s.out, substr(f.out, s.n, 1)), 'n', s.n + 1)
    ELSE named_struct('out', concat(s.out, c), 'n', s.n) END, s -> s.out)"""


def _written(key: str) -> str:
    new_key = f"sha2(concat({key}, ':key:', lower(f.found)), 256)"
    return f"""CASE f.kind
        WHEN 'mail' THEN concat('user-', substr(sha2(concat({key}, ':mail:', lower(f.found)), 256), 1, 12), regexp_extract(f.found, '@.*', 0))
        WHEN 'key' THEN left(if(f.found = lower(f.found), {new_key}, upper({new_key})), length(f.found))
        WHEN 'address' THEN concat_ws('.', f.new.a div 256, f.new.a % 256, f.new.b div 256, f.new.b % 256)
        ELSE coalesce({_LAYOUT}, f.found) END"""


def pseudonymise(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``df`` with pseudonyms in ``text_col``, and ``n_replaced``, the number of values replaced."""
    secret = "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"
    add = lambda value, name, have: f"transform(__pii, f -> named_struct({', '.join(f'{chr(39)}{h}{chr(39)}, f.{h}' for h in have)}, '{name}', {value}))"
    steps = [
        (_kind("f.found"), "kind", ["found"]),
        ("CASE WHEN f.kind LIKE 'year%' THEN 'date' WHEN f.kind LIKE '%phone' THEN 'phone' ELSE f.kind END", "class", ["found", "kind"]),
        (_BODY, "body", ["found", "kind", "class"]),
        (_halves(), "half", ["found", "kind", "class", "body"]),
        (_permuted(secret), "new", ["found", "kind", "body", "class", "half"]),
        (_DIGITS, "digits", ["found", "kind", "body", "new"]),
        (_OUT, "out", ["found", "kind", "body", "new", "digits"]),
        (_SKIPPED, "skipped", ["found", "kind", "new", "out"]),
    ]
    text = F.col(text_col)
    found = F.when(text.rlike(SOME) & text.rlike(ANY), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    out = df.withColumn("__pii", F.transform(found, lambda f: F.struct(f.alias("found"))))
    for value, name, have in steps:
        out = out.withColumn("__pii", F.expr(add(value, name, have)))
    replaced = F.expr("array_size(filter(__pii, f -> f.kind NOT LIKE 'year%' OR f.out IS NOT NULL))")
    out = out.withColumns({"__replaced": replaced, "__pii": F.expr(f"transform(__pii, f -> {_written(secret)})")})
    between = F.split(text, ANY, -1)
    woven = F.array_join(F.flatten(F.zip_with(between, "__pii", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return out.withColumns({
        text_col: F.when(F.col("__pii").isNull(), text).otherwise(woven), "n_replaced": F.coalesce("__replaced", F.lit(0)),
    }).drop("__pii", "__replaced")


def pseudonyms_job(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with pseudonyms; give a secret ``key`` of your own for data that leaves the house."""
    return pseudonymise(load_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
