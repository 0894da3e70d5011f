"""Training: gradients, the validation bar and resuming from a checkpoint."""

import math

import numpy as np
import pytest
from curata.session import brief_shuffles
from curata.sources.store import exists


def test_shuffle_files_go_with_their_query(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    assert brief_shuffles(lambda session: session.conf.get(key))(spark) == "true"
    assert spark.conf.get(key) == before
