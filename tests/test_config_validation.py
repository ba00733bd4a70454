"""Validation of the configuration tables against plain Python over their rows."""

import os
from collections import Counter

import pytest

from strata.plans import configs
from strata.plans.common import load


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bronze_and_silver_rows(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = configs.register_job_configs(spark, folder).collect()
    silver = [
        (
            str(r.pipeline_id),
            r.is_active == 1,
            r.dedupe_strategy == "latest_event_ts" and r.scd_type == "scd_type_1" and None not in (r.business_key, r.event_ts_column),
        )
        for r in load(spark, folder, "refine_config").collect()
    ]
    bronze = [
        (r.table_name, r.is_active == 1, r.write_mode in ("append", "overwrite") and None not in (r.source_format, r.source_path))
        for r in load(spark, folder, "ingest_config").collect()
    ]
    for layer, wanted in (("bronze", bronze), ("silver", silver)):
        assert Counter((r.name, r.active, r.accepted) for r in found if r.layer == layer) == Counter(wanted)
    assert sum(r.layer == "gold" for r in found) == load(spark, folder, "metric_config").count()
