"""Tests for database-specific SQL and JDBC safeguards."""

from unittest.mock import Mock

import pytest

from changeflow.errors import ConfigError
from changeflow.retry import RetryPolicy
from changeflow.sinks.destination import staging_name


def test_staging_name_is_truncated_to_fit_suffix():
    assert staging_name("x" * 120) == "x" * 118 + "_temp_load"
    assert staging_name("é" * 40, max_length=63) == "é" * 26 + "_temp_load"


def test_config_error_is_not_retried():
    operation = Mock(side_effect=ConfigError("wrong"))
    with pytest.raises(ConfigError):
        RetryPolicy().run(operation)
    assert operation.call_count == 1
