"""Tests for the Arrow batch size limit on Python tasks."""

from __future__ import annotations

import pyarrow as pa

from farepick.llm.tasks import BATCH_SETTING, limit_arrow_batch_size


def test_limits_arrow_batch_size_for_long_texts(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(0, 200, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    batch_sizes = [row.n for row in sizes_df.collect()]
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 50


def test_preserves_user_configured_batch_size(spark, set_option):
    set_option(BATCH_SETTING, "32m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_SETTING) == "32m"
