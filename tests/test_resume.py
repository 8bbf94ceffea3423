import threading

import pytest

from tidewater.plans.jobs import LoadInterrupted, run_full_load_steps
from tidewater.plans.silver import SilverRun
from tidewater.sources.raw import RAW_FEEDS, SCHEMAS


def test_independent_steps_of_a_load_run_side_by_side(spark, tmp_path, monkeypatch):
    for feed in RAW_FEEDS:
        spark.createDataFrame([], SCHEMAS[feed]).write.parquet(str(tmp_path / f"{feed}.parquet"))
    ensure, both = SilverRun.ensure, threading.Barrier(2, timeout=30)

    def meet(self, step):
        if step in ("investment_team", "entity") and self.wh.step_done(step) is None:
            both.wait()
        return ensure(self, step)

    monkeypatch.setattr(SilverRun, "ensure", meet)
    with pytest.raises(LoadInterrupted, match="silver step asset"):
        run_full_load_steps(spark, str(tmp_path), "side-by-side", stop_after=4)
