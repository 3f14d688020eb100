import pytest

from hurstlab.params import AnalysisParams, q_grid, scale_grid


def test_default_scale_grid():
    assert AnalysisParams().scales == [16, 20, 25, 32, 40, 51, 64, 81, 102, 128, 161, 203, 256, 323, 406, 512, 645, 813, 1024]


def test_short_and_small_grids():
    assert scale_grid(16, 128, 7) == [16, 23, 32, 45, 64, 91, 128]
    assert scale_grid(4, 32, 7) == [4, 6, 8, 11, 16, 23, 32]
    assert scale_grid(4, 8, 3) == [4, 6, 8]


def test_repeated_scales_are_kept():
    assert scale_grid(4, 16, 19) == [4, 4, 5, 5, 5, 6, 6, 7, 7, 8, 9, 9, 10, 11, 12, 13, 14, 15, 16]


def test_default_q_grid_holds_zero_and_two():
    step, qs = q_grid(-5, 5, 101)
    assert step == 0.1 and len(qs) == 101
    assert qs[50] == 0.0 and qs[70] == 2.0 and qs[0] == -5.0 and qs[-1] == 5.0


def test_wide_q_grid_and_snapped_zero():
    step, qs = q_grid(-10, 10, 101)
    assert step == 0.2 and qs[50] == 0.0 and qs[60] == 2.0
    assert q_grid(-5, 5, 31)[1][15] == 0.0


def test_log_base_does_not_change_grid():
    assert AnalysisParams(log_base=10).scales == AnalysisParams().scales


@pytest.mark.parametrize(
    "kw",
    [dict(q_count=1), dict(scale_count=1), dict(q_min=1.0, q_max=1.0), dict(scale_min=1),
     dict(scale_min=64, scale_max=32), dict(reg_param=-1.0), dict(l1_ratio=2.0), dict(log_base=1.0)],
)
def test_invalid_parameters_raise(kw):
    with pytest.raises(ValueError):
        AnalysisParams(**kw)
