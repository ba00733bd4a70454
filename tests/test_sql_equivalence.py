"""Each job against DuckDB SQL stating what it returns, on the given
tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import ast
import os

import pytest

from compare import assert_same, duck
from strata.plans import configs, history, training
from strata.plans.common import load


# Fully tied copies may supply any one whole row: compare the key and the
# ranking columns only.
RANKED = ["trans_num", "event_ts", "amt", "merchant", "category", "is_fraud"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_silver_csv_round_trips(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(training.export_silver_csv(spark, folder), duck(folder), training.EXPORT_SILVER_CSV_SQL)


def test_metric_specs_read_as_their_literals(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    expected = [
        (r.pipeline_id, r.target_table_name, ast.literal_eval(r.group_by_columns), i, name, text, r.is_active)
        for r in load(spark, folder, "metric_config").collect()
        for i, (name, text) in enumerate(ast.literal_eval(r.metrics).items(), 1)
    ]
    assert sorted(map(tuple, configs.metric_spec_parse(spark, folder).collect())) == sorted(expected)
