"""CSV parsing and validation tests. All CSV data, including malformed lines, is synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, nullif

from tests.datasets import Interaction
from tests.support import assert_rows_equal, get_final_plan
from tillscope.jobs.feature_table import LOAD_PROFILE, FeatureTable
from tillscope.operators.cleaning import load_profile, prepare
from tillscope.operators.csv_quality import column_types, find_invalid_lines
from tillscope.plans import loading
from tillscope.plans.inputs import csv_exports
from tillscope.schemas import ARCHIVED_LINES
from tillscope.sources.csv import (
    LENIENT_PARSE_OPTIONS,
    HEADER,
    Notation,
    read_interactions,
)
from tillscope.sources.literals import create_literal_df
from tillscope.sources.tables import read_table
from tillscope.storage.store import Store

RECORD = "2024-03-04 12:00:00 UTC,view,1,home.lamps,acme,10.00,1"


def backwards(line):
    return ",".join(reversed(line.split(",")))


def make_archive_df(spark, *lines):
    rows = [(line_id, "export.csv", line) for line_id, line in enumerate(lines)]
    return create_literal_df(spark, rows, ARCHIVED_LINES)


def test_interactions_round_trip_through_csv(spark, small_dir, tmp_path):
    # CSV does not distinguish null from the empty string.
    string_columns = {
        name: nullif(name, lit("")) for name in ("event_type", "category_code", "brand")
    }
    source_df = read_table(spark, small_dir, "interactions").withColumns(string_columns)
    source_df.repartition(3).write.options(
        header=True,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(str(tmp_path / "export"))
    assert_rows_equal(read_interactions(spark, str(tmp_path / "export")), source_df)


def test_reads_crlf_bom_and_gzip_files(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(
        f"{HEADER}\r\n{RECORD}\r\n\r\n".encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{RECORD}".encode())
    )
    assert_rows_equal(
        read_interactions(spark, str(tmp_path)), [Interaction(), Interaction()]
    )


def test_columns_are_resolved_by_name_when_header_has_extra_columns(spark, tmp_path):
    header = 'user_id,"note, free",event_time,event_type,product_id,category_code,brand,price,visit'
    record = '1,"a, b",2024-03-04 12:00:00 UTC,view,1,home.lamps,acme,10.00,v-1'
    (tmp_path / "export.csv").write_bytes(
        f"{header}\r\n{record}\r\n".encode("utf-8-sig")
    )
    assert_rows_equal(read_interactions(spark, str(tmp_path)), [Interaction()])
    assert_rows_equal(read_interactions(spark, str(tmp_path), header), [Interaction()])


@pytest.mark.parametrize("content", ["", "\n", RECORD])
def test_headerless_files_use_default_columns(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    assert_rows_equal(
        read_interactions(spark, str(tmp_path)),
        [Interaction()] if content.strip() else [],
    )


def test_header_is_detected_per_file_after_leading_blank_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"\n  \n{backwards(HEADER)}\n{backwards(RECORD + '7')}\n"
    )
    assert_rows_equal(
        read_interactions(spark, str(tmp_path)), [Interaction(user_id=17)]
    )
    (tmp_path / "b é%.csv").write_text(f"{HEADER}\n{RECORD}8\n{HEADER}\n")
    assert_rows_equal(
        read_interactions(spark, str(tmp_path)),
        [Interaction(user_id=17), Interaction(user_id=18)],
    )


def test_header_applies_to_all_splits_of_its_file(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", 2000)
    (tmp_path / "a.csv").write_text(
        "\n".join(map(backwards, [HEADER, *[RECORD] * 200]))
    )
    (tmp_path / "b.csv").write_text("\n".join([HEADER, *[RECORD] * 200]))
    assert_rows_equal(read_interactions(spark, str(tmp_path)), [Interaction()] * 400)


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (
            [f"{HEADER}\n{RECORD}\n{backwards(HEADER)}"],
            "0.csv holds headers that order",
        ),
        ([HEADER, HEADER.replace("brand", "maker")], "1.csv lacks brand"),
        ([HEADER, backwards(HEADER), RECORD], "2.csv has no header"),
    ],
)
def test_ambiguous_schema_raises_error_with_file_name(
    spark, tmp_path, files, complaint
):
    for index, content in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_interactions(spark, str(tmp_path)).collect()


def test_escaped_quotes_and_commas_parse_regardless_of_line_length(spark, tmp_path):
    template = '2024-03-04 12:00:00,view,1,{},"the ""best"", ltd",10,1'
    padded_categories = [
        "x" * (length - len(template.format(""))) for length in (100, 1023, 1024, 5000)
    ]
    lines = [
        *map(template.format, padded_categories),
        RECORD + ',"a,b"' * 5000,
        RECORD + "," * 5000,
    ]
    lines.append(template.format('"' + '"",' * 100_000 + '"'))
    (tmp_path / "export.csv").write_text("\n".join(lines))
    expected = [
        Interaction(category_code=category, brand='the "best", ltd')
        for category in [*padded_categories, '",' * 100_000]
    ]
    assert_rows_equal(
        read_interactions(spark, str(tmp_path), HEADER),
        [*expected, Interaction(), Interaction()],
    )


def test_iso_timestamps_parse_to_utc_only_in_lenient_mode(spark, tmp_path):
    # This time falls in the DST gap of the test session's time zone.
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    expected_times = {
        "2024-03-10T02:30:00": dst_gap_time,
        "2024-03-10 02:30:00.000001": dst_gap_time.replace(microsecond=1),
        "2024-03-10T02:30:00.250Z": dst_gap_time.replace(microsecond=250_000),
        "2024-03-10T04:30:00.000+02:00": dst_gap_time,
        "2024-03-09T21:00:00-0530": dst_gap_time,
        "1500-03-01T00:00:00 UTC": datetime(1500, 3, 1),
        "2024-02-30T00:00:00": None,
        "2024-03-10T02:30:00 CET": None,
    }
    (tmp_path / "export.csv").write_text(
        "\n".join(f"{time},{time}" for time in expected_times)
    )
    lenient_df = read_interactions(spark, str(tmp_path), notation=LENIENT_PARSE_OPTIONS)
    assert_rows_equal(
        lenient_df.select("event_type", "event_time"), expected_times.items()
    )
    assert (
        read_interactions(spark, str(tmp_path))
        .where("event_time IS NOT NULL")
        .isEmpty()
    )


def test_parses_custom_timestamp_format(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "10.03.2024 02:30,view\n31.02.2024 02:30,view\nsoon,view"
    )
    df = read_interactions(spark, str(tmp_path), notation=Notation("dd.MM.yyyy HH:mm"))
    assert_rows_equal(
        df.select("event_time"), [(datetime(2024, 3, 10, 2, 30),), (None,), (None,)]
    )


def test_stored_load_profile_matches_parsed_records(
    spark, awkward_dir, empty_dir, tmp_path
):
    for data_dir in (awkward_dir, empty_dir):
        exports = csv_exports(spark, data_dir)
        FeatureTable(spark, str(tmp_path)).load_csv(exports, HEADER)
        expected = load_profile(read_interactions(spark, exports, HEADER))
        assert_rows_equal(Store(spark, str(tmp_path)).read(LOAD_PROFILE), expected)


def test_header_with_missing_column_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks user_id"):
        read_interactions(spark, str(tmp_path), HEADER.replace("user_id", "customer"))


def test_unparseable_value_nulls_only_its_field(spark, tmp_path):
    lines = [
        "2024-11-31 10:00:00,cart,sku1,a,b,free,1",
        "2024-03-10 02:30:00,view",
        HEADER,
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    expected = [
        (None, "cart", None, "a", "b", None, 1),
        (datetime(2024, 3, 10, 2, 30), "view", None, None, None, None, None),
    ]
    assert_rows_equal(read_interactions(spark, str(tmp_path)), expected)


def test_unbalanced_quotes_and_backslashes_do_not_merge_lines(spark, tmp_path):
    malformed_lines = [
        'x,view,1,"never closed',
        'x,view,1,a"b,c,1,2',
        "x,view,1,a,b,1,2\\",
        '"',
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(f"{line}\n{RECORD}" for line in malformed_lines)
    )
    rows = read_interactions(spark, str(tmp_path)).collect()
    assert len(rows) == 8 and rows.count(Interaction()) == 4


def test_filters_do_not_cause_lines_to_be_reparsed(spark, tmp_path):
    (tmp_path / "export.csv").write_text(RECORD)
    plan = get_final_plan(prepare(read_interactions(spark, str(tmp_path))))
    assert plan.count("regexp_extract_all(") == plan.count("split(") == 1


def test_validation_errors_are_listed_in_column_order(spark):
    lines_df = make_archive_df(
        spark, HEADER, RECORD, "", "soon,,x,a,b,free,guest,", RECORD + ",retry"
    )
    all_errors = (
        "field_count,bad_event_time,no_event_type,no_product_id,bad_price,no_user_id"
    )
    invalid_df = find_invalid_lines(lines_df).select("line_id", "problems", "dropped")
    assert_rows_equal(invalid_df, [(3, all_errors, True), (4, "field_count", False)])


def test_every_record_is_either_kept_or_reported_as_dropped(spark, awkward_dir):
    records_df = loading.csv_interactions_read(spark, awkward_dir)
    dropped_df = loading.csv_line_validation(spark, awkward_dir).where("dropped")
    assert 0 < dropped_df.count() == records_df.count() - prepare(records_df).count()


def test_column_with_one_invalid_value_is_inferred_as_string(spark):
    lines_df = make_archive_df(spark, RECORD, ",view,2,,acme,free,2147483648")
    types = {
        row.column_name: row.inferred_type for row in column_types(lines_df).collect()
    }
    assert [
        types[name] for name in ("event_time", "product_id", "price", "user_id")
    ] == [
        "timestamp",
        "int",
        "string",
        "bigint",
    ]
