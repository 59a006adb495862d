"""Tests for importing a BI model from CSV. All input files, valid and invalid, are synthetic."""

import pytest

from plangap.reports.bi_model import InvalidInputFileError, import_bi_model
from plangap.sources.versions import current_version
from tests.compare import assert_same_rows, collect_rows
from tests.tables import read_rows

INPUT_CSV_FILES = {
    "dim_region": '\ufeffregion_id,region_name,country\r\n1,"N, ""W""\nx\\",\r\n2,Idle,A\r\n',
    "dim_department": 'department_id,department_name,cost_center\n1, Öl ,""\n',
    "budget_revenue": (
        "budget_id,region_id,year,month,budgeted_revenue\n1,1,2025,1,80\n2,1,2024,1,9\n"
    ),
    "actual_revenue_by_region_month": (
        "month,region_id,note,actual_revenue\n2,1,,100.0\n1,8,,1\n1,9,,2\n"
    ),
    "budget_opex": "budget_id,department_id,year,month,budgeted_amount\n",
    "actual_opex": "actual_id,department_id,year,month,actual_amount\n1,1,2025,13,5.25\n",
}


def write_input_csvs(input_dir, **overrides) -> str:
    input_dir.mkdir()
    for name, content in (INPUT_CSV_FILES | overrides).items():
        if content is not None:
            (input_dir / f"{name}.csv").write_bytes(content.encode())
    return str(input_dir)


def test_import_casts_stores_and_aggregates_input_files(spark, data_dir, output_dir):
    assert_same_rows(
        collect_rows(
            import_bi_model(spark, write_input_csvs(data_dir), output_dir=output_dir)
        ),
        [
            ("Revenue", 1, 'N, "W"\nx\\', None, 2, 80, 100, 25.0),
            ("Revenue", None, None, None, 2, 0, 3, 0.0),
            ("OpEx", 1, " Öl ", "", 1, 0, 5.25, 0.0),
        ],
    )
    version_dir = current_version(spark, f"{output_dir}/imported_bi_model")
    [department] = read_rows(version_dir, "dim_department")
    assert (department["department_id"], department["parent_id"]) == (1, None)


@pytest.mark.parametrize(
    "content",
    [
        None,
        "",
        "actual_id,department_id,year,month\n1,1,2025,1\n",
        INPUT_CSV_FILES["actual_opex"] + "2,1,2025,1,much\n",
        INPUT_CSV_FILES["actual_opex"] + "2,1,2025,1.5,3\n",
        INPUT_CSV_FILES["actual_opex"] + "2,1,2025,1\n",
        INPUT_CSV_FILES["actual_opex"] + "2,,2025,1,3\n",
    ],
    ids=["no file", "empty", "no column", "word", "fraction", "short", "no id"],
)
def test_invalid_file_is_reported_and_nothing_is_published(
    spark, data_dir, output_dir, content
):
    with pytest.raises(InvalidInputFileError, match="actual_opex.csv"):
        import_bi_model(
            spark,
            write_input_csvs(data_dir, actual_opex=content),
            output_dir=output_dir,
        )
    assert current_version(spark, f"{output_dir}/imported_bi_model") is None
