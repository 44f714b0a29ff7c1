"""Tests for the library. All stations, rides and files built here are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.compare")
