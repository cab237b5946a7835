import pytest

from tessera.plans import formats as T
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_roundtrip_preserves_rows_in_order(spark, folder, scratch_dir):
    tables_dir = data_dir(folder)
    out = f"{scratch_dir}/ratings-text-{folder}"
    back = T.ratings_text_roundtrip_job(spark, tables_dir, out)
    assert_same_rows(spark_rows(back), duck_rows(duck(tables_dir), T.RATINGS_TEXT_ROUNDTRIP_SQL))
    # Pairing is by position: tab and '::' ratings agree row by row.
    assert back.where("NOT (rating <=> CAST(rating_d AS INT))").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_titles_latin1(spark, folder, scratch_dir):
    tables_dir = data_dir(folder)
    back = {r.item_id: r.title for r in T.titles_latin1_roundtrip_job(spark, tables_dir, f"{scratch_dir}/latin1-{folder}").collect()}
    movies = spark.read.parquet(f"{tables_dir}/movies.parquet").collect()
    expected = {}
    for m in movies:
        t = m.title
        if t is not None:
            t = t.encode("latin-1", errors="replace").decode("latin-1")
        expected[m.item_id] = t if t else None
    assert back == expected


def test_ascii_titles_match_sql(spark):
    tables_dir = data_dir("odd")
    assert_same_rows(spark_rows(T.ascii_titles_job(spark, tables_dir)), duck_rows(duck(tables_dir), T.ASCII_TITLES_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_names_roundtrip(spark, folder, scratch_dir):
    tables_dir = data_dir(folder)
    back = spark_rows(T.names_space_roundtrip_job(spark, tables_dir, f"{scratch_dir}/names-{folder}"))
    assert_same_rows(back, duck_rows(duck(tables_dir), "SELECT node_id, name FROM node_names"))


def test_names_with_quotes_and_spaces(spark, scratch_dir):
    rows = [(1, "RED FOX"), (2, 'SAY "HI" '), (3, None), (4, "A/B "), (5, "")]
    names = spark.createDataFrame(rows, "node_id bigint, name string")
    path = f"{scratch_dir}/names-small"
    T.write_lines(T.name_lines(names), path)
    assert sorted(tuple(r) for r in T.read_space_names(spark, path).collect()) == sorted(rows, key=lambda r: r[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_members_header_csv(spark, folder, scratch_dir):
    tables_dir = data_dir(folder)
    back = T.members_header_csv_job(spark, tables_dir, f"{scratch_dir}/members-{folder}")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["bigint", "string", "int", "int"]
    expected = duck_rows(duck(tables_dir), "SELECT id, CASE WHEN name = '' THEN NULL ELSE name END, age, friends FROM members")
    assert_same_rows(spark_rows(back), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positional_parse(spark, folder, scratch_dir):
    tables_dir = data_dir(folder)
    back = T.readings_positional_parse_job(spark, tables_dir, f"{scratch_dir}/lines-{folder}", f"{scratch_dir}/rej-{folder}")
    assert_same_rows(spark_rows(back), duck_rows(duck(tables_dir), T.READINGS_POSITIONAL_PARSE_SQL))
    rejects = spark.read.parquet(f"{scratch_dir}/rej-{folder}").count()
    assert rejects == duck(tables_dir).execute("SELECT count(*) FROM station_readings WHERE value IS NULL").fetchone()[0]
