"""Test how rows are partitioned into tasks for MLlib boosting."""

from wellsift.learning.mllib import MAX_VALUES_PER_BOOSTING_TASK, boosting_tasks


def test_task_size_scales_before_task_count():
    assert [boosting_tasks(n) for n in (1, 1_280_000, 12_800_000, 128_000_000)] == [
        1,
        2,
        13,
        16,
    ]
    assert 10**10 / boosting_tasks(10**10) <= MAX_VALUES_PER_BOOSTING_TASK
