"""Tests for the dense and iterative solvers used in the goal model's Newton steps."""

from itertools import permutations
from unittest.mock import Mock

import numpy as np
import pytest

from touchline.models import goals


def test_dense_solver_needs_few_matrix_products_and_matches_iterative_solver(
    monkeypatch,
):
    design = goals._DesignMatrix(*np.array(list(permutations(range(20), 2))).T, 20)
    exposure = np.full(760, 1 / 760)
    solver_args = (
        design,
        exposure,
        exposure * np.random.default_rng(0).poisson(1.4, 760),
        0.001,
        np.zeros(design.width),
    )
    design.times = Mock(wraps=design.times)
    dense_coefficients = goals._minimise(*solver_args)
    assert design.times.call_count < 15
    monkeypatch.setattr(goals, "_MAX_DENSE_WIDTH", 0)
    assert dense_coefficients == pytest.approx(goals._minimise(*solver_args), abs=1e-9)
