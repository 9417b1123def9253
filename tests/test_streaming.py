import os
import shutil
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from loanbook.functions.measures import delay_days
from loanbook.operators.dedup import survivors
from loanbook.sources.tables import read_table
from loanbook.streaming import payments as S
from tests.compare import assert_same_rows
from tests.conftest import data_root


def staged(spark, scratch, parts=4):
    """The sf0.001 snapshots split by arrival time into files written oldest first."""
    ph = read_table(spark, os.path.join(data_root(), "sf0.001"), "payment_history")
    bounds = ph.agg(F.min("reported_at"), F.max("reported_at")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) / parts
    folder = os.path.join(scratch, "feed")
    for i in range(parts):
        start, end = lo + step * i, (lo + step * (i + 1) if i < parts - 1 else None)
        part = ph.filter(F.col("reported_at") >= start)
        if end is not None:
            part = part.filter(F.col("reported_at") < end)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i}", src), os.path.join(folder, f"{i:03d}.parquet"))
    return ph, folder


@pytest.mark.parametrize(
    "query",
    [S.streaming_latest_state, S.streaming_default_entries, S.streaming_daily_arrivals, S.streaming_period_watermark],
)
def test_a_folder_of_part_files_streams_like_one_file(spark, scratch, query):
    source = os.path.join(data_root(), "sf0.001")
    one, many = os.path.join(scratch, "one"), os.path.join(scratch, "many")
    os.makedirs(one)
    shutil.copy(os.path.join(source, "payment_history.parquet"), one)
    # Part files in no order of arrival.
    read_table(spark, source, "payment_history").repartition(4).write.parquet(os.path.join(many, "payment_history.parquet"))
    expected = query(spark, one).collect()
    assert expected
    assert_same_rows(query(spark, many).collect(), expected, query.__name__)
