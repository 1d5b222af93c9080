import numpy as np
import pytest

from aislewise.llm.calibration import Calibration


def test_recovers_logistic_probabilities():
    margins = np.linspace(-3, 3, 61)
    true_probs = 1 / (1 + np.exp(-2 * margins - 1))

    calibration = Calibration.fit(
        [
            (margin, 1000, round(1000 * prob))
            for margin, prob in zip(margins, true_probs)
        ]
    )

    assert calibration.chances(margins) == pytest.approx(true_probs, abs=0.005)


def test_fits_non_logistic_step_function():
    far_below = (-5.0, 1000, 50)
    just_below = (0.0, 1000, 60)
    above = (0.1, 8000, 7900)

    probs = Calibration.fit([above, far_below, just_below]).chances([-5.0, 0.0, 0.1])

    assert probs == pytest.approx([0.05, 0.06, 0.99], abs=0.03)


def test_small_sample_probabilities_strictly_increase_between_zero_and_one():
    labels = [0, 0, 1, 0, 1, 1, 1]

    calibration = Calibration.fit(
        [(float(margin), 1, label) for margin, label in enumerate(labels)]
    )
    probs = calibration.chances([-1e6, *range(7), 1e6])

    assert (np.diff([0, *probs, 1]) > 0).all()


def test_probability_defaults_to_half_without_labels():
    assert Calibration.fit([]).chances([-1.0, 1.0]).tolist() == [0.5, 0.5]
