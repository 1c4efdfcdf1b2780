"""The shared work folder."""

from unittest import mock

import pytest

from martkit.session import shared_dir


def test_cluster_needs_a_shared_folder():
    session = mock.MagicMock()
    context = session.sparkContext
    context.master = "spark://cluster:7077"
    context._jsc.sc().getCheckpointDir().isDefined.return_value = False
    context.getConf().get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
