"""Pseudonyms keep the format, link equal values and never collide. All data are made up for the test."""

import ipaddress
import re
from datetime import date, timedelta

import pytest

from tessera.llm import pii


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


@pytest.fixture(scope="module")
def renamed(spark):
    def run(values, key="k"):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id int, text string")
        rows = sorted(pii.pseudonymise(df, key).collect())
        return [r.text for r in rows]

    return run


FORMATS = {
    "card": ([f"4{i:014d}" + str(-luhn(f"4{i:014d}0") % 10) for i in range(300)], r"\d{16}"),
    "spaced": ([f"1234 5678 9012 {i:04d}" for i in range(300)], r"\d{4} \d{4} \d{4} \d{4}"),
    "phone": ([f"+1 ({i:03d}) 555-7713" for i in range(300)], r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "security": ([f"123-45-{i:04d}" for i in range(300)], r"\d{3}-\d\d-\d{4}"),
    "iso": ([str(date(1999, 12, 1) + timedelta(i)) for i in range(300)], r"\d{4}-\d\d-\d\d"),
    "dotted": ([f"{date(1999, 12, 1) + timedelta(i):%d.%m.%Y}" for i in range(300)], r"\d\d\.\d\d\.\d{4}"),
    "month first": ([f"{date(1999, 12, 1) + timedelta(i):%m/%d/%Y}" for i in range(600) if (date(1999, 12, 1) + timedelta(i)).day > 12], r"\d\d/(1[3-9]|[23]\d)/\d{4}"),
    "area code": ([f"({i:03d}) 123-4567" for i in range(300)], r"\(\d{3}\) \d{3}-\d{4}"),
    "three groups": ([f"555.123.{i:04d}" for i in range(300)], r"\d{3}\.\d{3}\.\d{4}"),
    "leading 0": ([f"0171/123 {i:04d}" for i in range(300)], r"\d{4}/\d{3} \d{4}"),
    "pairs": ([f"01 23 45 {i // 100:02d} {i % 100:02d}" for i in range(300)], r"\d\d( \d\d){4}"),
    "address": ([f"10.0.{i % 256}.{i}" for i in range(256)], r"\d+\.\d+\.\d+\.\d+"),
    "mail": ([f"jo.{i}@mail.example.com" for i in range(300)], r"user-[0-9a-f]{12}@mail\.example\.com"),
    "accented mail": ([f"zoë.{i}@mail.example.com" for i in range(300)], r"user-[0-9a-f]{12}@mail\.example\.com"),
    "key": ([f"{i:040x}"[::-1] for i in range(300)], r"[0-9a-f]{40}"),
    "capital key": ([f"{i:039X}"[::-1] + "A" for i in range(300)], r"[0-9A-F]{40}"),
}


@pytest.mark.parametrize("name", FORMATS)
def test_format_and_no_collisions(renamed, name):
    values, pattern = FORMATS[name]
    out = renamed(values)
    assert all(re.fullmatch(pattern, o) for o in out), out[:5]
    assert len(set(out)) == len(values) and sum(a == b for a, b in zip(values, out)) <= 1
    assert renamed(values[:3], "other") != out[:3] == renamed(values[:3])
    if name in ("card", "spaced"):
        plain = [[re.sub(" ", "", x) for x in side] for side in (values, out)]
        assert [luhn(x) % 10 for x in plain[0]] == [luhn(x) % 10 for x in plain[1]]
    if name == "address":
        assert all(ipaddress.ip_address(o) for o in out)
    if name == "iso":
        assert all(date.fromisoformat(o) for o in out)


def test_equal_values_stay_linked(renamed):
    a, b = renamed(["Card 1234-5678-9012-3452, born 03/02/2001.", "1234567890123452 on 2001-02-03"])
    assert re.sub(r"\D", "", a.split(",")[0]) == b.split()[0]
    day = re.search(r"(\d\d)/(\d\d)/(\d{4})", a)
    assert b.split()[-1] == f"{day[3]}-{day[2]}-{day[1]}"


def test_other_ways_of_writing(renamed):
    days = [date(1800, 1, 1) + timedelta(i) for i in range(0, 146097, 29)] + [date(2199, 12, 31)]
    iso, last = renamed([str(d) for d in days]), renamed([f"{d:%m/%d/%Y}" if d.day > 12 else f"{d:%d/%m/%Y}" for d in days])
    new = [date.fromisoformat(d) for d in iso]
    assert len({*new}) == len({*last}) == len(days)
    assert [f"{d:%m/%d/%Y}" if d.day > 12 else f"{d:%d/%m/%Y}" for d in new] == last
    a, b = renamed(["Call(555) 123-4567.", "+1 555 123 4567"])
    assert a != "Call(555) 123-4567." and re.sub(r"\D", "", a) == re.sub(r"\D", "", b)[1:]


def test_only_replaced_values_count(spark):
    df = spark.createDataFrame([("12/31/1980, 30.02.2001, (555) 123-4567, Phys. 12 (1999) 123-1304",)], "text string")
    row = pii.pseudonymise(df, "k").first()
    assert row.n_replaced == 2 and row.text.endswith("Phys. 12 (1999) 123-1304") and "30.02.2001" in row.text


def test_the_rest_stays(spark):
    clean = [None, "", "No data, 12 eggs, v2.0.4.", "2001-02-30 and 999.1.2.3 and 1.2.3.4.5", "x" * 100_000, "$1 \\ {0} 'é'", "1234567890"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(clean)], "doc_id int, text string, N_REPLACED string")
    found = pii.pseudonymise(df, "it's \\ a key").collect()
    assert [r.text for r in sorted(found)] == clean
    text = "a@b.example.com, $1 \\ +1 (017) 555-7713;10.1.2.3"
    row = pii.pseudonymise(spark.createDataFrame([(text,)], "text string"), "k").first()
    assert row.n_replaced == 3
    assert re.fullmatch(r"user-\w{12}@b\.example\.com, \$1 \\ \+1 \(\d{3}\) \d{3}-\d{4};\d+\.\d+\.\d+\.\d+", row.text)
    assert pii.pseudonymise(df.limit(0), "k").count() == 0
