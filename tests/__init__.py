"""Tests for the hourbook library."""

import pytest

pytest.register_assert_rewrite("tests.support")
