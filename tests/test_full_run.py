"""Test the end-to-end pipeline from raw records to submission, including restarts and the CLI."""

import shutil

import numpy as np
import pandas as pd
import pytest
from tests.support import view
from wellsift.__main__ import available_jobs, main
from wellsift.functions.sql import with_columns
from wellsift.operators.association import FeatureSelector
from wellsift.sources.stages import Stage


def test_cli_runs_single_job(spark, small_dir, tmp_path):
    main(["job", "class_distribution", small_dir, str(tmp_path)])
    assert (
        Stage(spark, str(tmp_path), "class_distribution")
        .current()
        .table("result")
        .count()
        == 3
    )
    assert all(job.__doc__ for job in available_jobs().values())
