"""Concurrent Spark actions are isolated from each other."""

import threading
from functools import partial

from cohortlens.runtime import run_concurrently


def test_concurrent_actions_have_isolated_local_properties(spark):
    names = ["first", "second", "third"]
    sc = spark.sparkContext
    write_barrier = threading.Barrier(len(names), timeout=60)

    def set_and_get_property(name):
        sc.setLocalProperty("owner", name)
        write_barrier.wait()
        return sc.getLocalProperty("owner")

    assert run_concurrently(
        spark, {name: partial(set_and_get_property, name) for name in names}
    ) == dict(zip(names, names))
