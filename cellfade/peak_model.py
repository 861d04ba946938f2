"""Constants for the pseudo-Voigt model of a histogram.

The height at x of a peak with amplitude A, position m, width s and Lorentzian fraction a is

    (1 - a) * A / (1.772 * s) * exp(-(x - m)^2 / (2.773 * s^2))  +  a * A / 3.141 * s / ((x - m)^2 + s^2)

and a histogram's curve is the sum of its peaks. Stored parameters are only meaningful with exactly
these constants.
"""

import numpy as np
from numpy.typing import ArrayLike

# Constants in the formula above.
GAUSS_NORM = 1.772
GAUSS_SPREAD = 2.773
LORENTZ_NORM = 3.141

# Slopes are compared as integers after scaling the histogram's maximum to this value.
SLOPE_SCALE = 10_000

# Initial shape parameters for a fit. Bins without a peak keep these values.
START_SIGMA = 1.0
START_ALPHA = 0.5

# Parameter bounds for a fitted peak. Its amplitude lies between 0 and AMP_FACTOR * height + AMP_MARGIN.
AMP_FACTOR = 20
AMP_MARGIN = 0.01
SIGMA_BOUNDS = (0.01, 100.0)
ALPHA_BOUNDS = (0.0, 1.0)

# If a fit has not converged after this many evaluations, both error metrics are set to FAILED.
MAX_EVALUATIONS = 50_000
FAILED = -1.0
ERROR_DECIMALS = 2

# Offsets of the fit's linearly interpolated sample points between adjacent bins, on a scale from 0
# to SEGMENT_LENGTH. Sampling is denser at both ends, which weights the fit towards the actual bin values.
SEGMENT_LENGTH = 20
STEPS_AT_START = np.linspace(0, 0.001, 10)
STEPS_BETWEEN = np.linspace(0.101, 19.899, 10)
STEPS_AT_END = np.linspace(19.999, 20, 10)[:8]
STEPS = np.concatenate([STEPS_AT_START, STEPS_BETWEEN, STEPS_AT_END])


def peak_height(
    x: ArrayLike, amp: ArrayLike, mean: ArrayLike, sigma: ArrayLike, alpha: ArrayLike
) -> np.ndarray:
    """Evaluate a pseudo-Voigt peak at ``x``."""
    z_squared = (np.subtract(x, mean) / sigma) ** 2
    gauss = np.exp(-z_squared / GAUSS_SPREAD) / GAUSS_NORM
    lorentz = 1 / (1 + z_squared) / LORENTZ_NORM
    return (gauss + (lorentz - gauss) * alpha) * amp / sigma
