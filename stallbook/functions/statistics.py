"""Closed-form expressions for the count models used in sales estimates."""

from stallbook.functions.sql import literal, safe_divide


def decay_weight(age: str, half_life: str) -> str:
    """Return an exponential decay weight that is 1 at age 0 and halves every `half_life`."""
    return f"pow(0.5D, ({age}) / {half_life})"


def posterior_exposure(exposure: str, prior_rate: str, prior_units: str) -> str:
    """Return the posterior gamma rate parameter: observed exposure plus prior exposure, `prior_units / prior_rate`."""
    return f"({exposure} + {safe_divide(prior_units, prior_rate)})"


def shrunk_rate(units: str, exposure: str, prior_rate: str, prior_units: str) -> str:
    """Return the gamma-Poisson posterior mean: `units / exposure` shrunk towards the prior; null for a zero prior."""
    return safe_divide(
        f"{units} + {prior_units}",
        posterior_exposure(exposure, prior_rate, prior_units),
    )


def shrunk_share(
    successes: str, trials: str, prior_share: str, prior_trials: str
) -> str:
    """Return the beta-binomial posterior mean: `successes / trials` shrunk towards the prior."""
    return safe_divide(
        f"{successes} + {prior_trials} * {prior_share}", f"{trials} + {prior_trials}"
    )


def gamma_quantile(mean: str, shape: str, z: float) -> str:
    """Approximate the gamma quantile at z-score `z` using the Wilson-Hilferty (1931) cube-root transformation."""
    variance = f"IF({shape} > 0, 1 / (9 * ({shape})), NULL)"
    cube_root = f"(1 - {variance} + {literal(z)} * sqrt({variance}))"
    return f"{mean} * pow(IF({cube_root} < 0, 0, {cube_root}), 3)"


def poisson_deviance(actual: str, predicted: str) -> str:
    """Return the Poisson deviance of a single count. `predicted` must be positive."""
    return f"2 * (IF({actual} = 0, 0, {actual} * ln({actual} / {predicted})) - ({actual} - {predicted}))"


def log_gamma(x: str) -> str:
    """Approximate log-gamma for x > 0 to about 1e-11, using Stirling's series at x + 8 and the gamma recurrence."""
    x = f"double({x})"
    z = f"({x} + 8)"
    series = f"(1 / 12D - (1 / 360D - (1 / 1260D - 1 / (1680 * {z} * {z})) / ({z} * {z})) / ({z} * {z})) / {z}"
    rising_factorial = " * ".join(f"({x} + {offset})" for offset in range(8))
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"
