"""The billing job from the command line."""

from __future__ import annotations

import pytest

from ledgerline import cli


def test_options_need_a_name_and_a_value():
    with pytest.raises(SystemExit):
        cli.parse_args(["--purchases", "a", "--products", "b", "--output", "c", "--input-option", "sep"])
