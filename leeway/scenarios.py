"""Standard drift scenarios for the card and bank datasets."""

from collections.abc import Mapping
from fractions import Fraction

from leeway.operators.stress import Linear, LogNormal, Redraw, Shift, Stretch

# Phase label attached to the events of each scenario.
PHASES = {"normal": "NORMAL", "mild": "MILD DRIFT", "severe": "SEVERE DRIFT"}

# Feature shifts for each card scenario, in baseline standard deviations.
CARD_STD_SHIFTS = {
    "mild": {"v14": 0.8},
    "severe": {"v14": -3.0, "v4": 2.8, "v12": -2.6, "v10": -2.4, "v11": 2.5},
}

# Transformation applied to the amount in each card scenario.
CARD_AMOUNT_SHIFTS = {
    "mild": Linear(scale=2.5, offset=20, noise=10, low=0, places=2),
    "severe": LogNormal(mean=6.5, deviation=1.2),
}

# Fixed shift used to evaluate a candidate card model against the serving model.
CARD_EVALUATION_SHIFT: Shift = {
    "v14": Linear(offset=2.5),
    "v4": Linear(offset=2.5),
    "v12": Linear(offset=2.4),
    "v10": Linear(offset=-2.4),
    "v11": Linear(offset=-2.5),
    "amount": Stretch(1.5),
}

# Replay pool: the fraction of the card table treated as training data, and the number of negatives taken from the rest.
CARD_TRAINING_SHARE = Fraction(220_000, 284_807)
CARD_REPLAY_NEGATIVES = 3000

# Synthetic drift scenarios for the bank table.
BANK_SCENARIOS: Mapping[str, Shift] = {
    "mild": {
        "age": Linear(offset=8, low=18, high=95, data_type="int"),
        "duration": Linear(scale=1.8, offset=30, noise=10, low=10, data_type="bigint"),
    },
    "severe": {
        "duration": Linear(scale=3.5, offset=100, noise=20, low=10, data_type="bigint"),
        "balance": Linear(scale=0.2, offset=-500),
        "housing": Redraw({"no": 0.7, "yes": 0.3}),
        "contact": Redraw({"cellular": 1.0}),
    },
}

# Natural drift in the bank table: job cohorts, from most to least similar to the typical customer.
JOB_COHORTS = {
    "normal": ["management", "technician", "admin.", "services"],
    "mild": ["entrepreneur", "self-employed", "housemaid"],
    "severe": ["retired", "student", "blue-collar", "unemployed"],
}

# Natural vs. synthetic drift comparison: jobs in the natural scenario, and the housing loan share in the synthetic one.
NON_EARNING_JOBS = ["retired", "student", "unemployed"]
SYNTHETIC_HOUSING_SHARE = Fraction(9, 10)


def build_card_feature_shifts(stddevs: Mapping[str, float]) -> dict[str, Shift]:
    """Build the card scenarios without the random amount shifts. Unprofiled features use a standard deviation of 1."""
    return {
        name: {
            feature: Linear(offset=num_stddevs * stddevs.get(feature, 1.0))
            for feature, num_stddevs in shifts.items()
        }
        for name, shifts in CARD_STD_SHIFTS.items()
    }


def build_card_scenarios(stddevs: Mapping[str, float]) -> dict[str, Shift]:
    """Build the mild and severe card scenarios from the baseline standard deviations."""
    return {
        name: {**shift, "amount": CARD_AMOUNT_SHIFTS[name]}
        for name, shift in build_card_feature_shifts(stddevs).items()
    }
