from functools import partial
from threading import Barrier

from txnscore.plans.concurrency import run_concurrently


def test_local_properties_are_inherited_and_isolated_per_thread(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(3, timeout=30)

    def set_and_read_owner(name):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        write_barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(
            spark, (partial(set_and_read_owner, name) for name in "abc")
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [("caller", name) for name in "abc"]
