"""Results do not depend on how long sequences are split across tasks.

Narrow time buckets and tiny scan blocks force every per-bucket carry and every
level of the blocked trip scan to be used; trips and headways must not change.
"""

import os
from collections import Counter

import pytest

from busgrid.operators import reports
from busgrid.params import Params
from busgrid.plans import tables


@pytest.mark.parametrize("mode", ["precise", "sliding"])
def test_same_trips_and_headways_with_small_buckets_and_blocks(spark, data_root, mode):
    folder = os.path.join(data_root, "sf0.001")
    wide = tables.chain(spark, folder, Params(), split_mode=mode)
    narrow = tables.chain(spark, folder, Params(bucket_s=120, scan_block=3), split_mode=mode)
    cols = ["device_id", "session_no", "trip_no", "ping_no", "direction"]
    assert Counter(map(tuple, wide.trips.select(*cols).collect())) == \
        Counter(map(tuple, narrow.trips.select(*cols).collect()))
    assert Counter(map(tuple, wide.headways().select(*reports.HEADWAY_COLUMNS).collect())) == \
        Counter(map(tuple, narrow.headways().select(*reports.HEADWAY_COLUMNS).collect()))
