"""Batched forward-backward algorithm for linear-chain CRFs."""

import numpy as np


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each step and the expected transition count for each label pair.

    Both `scores` and the marginals have shape (steps, labels, chains). Steps beyond a chain's length are treated
    as padding and ignored.
    """
    emission_factors = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_factors = np.exp(transitions - transitions.max()).astype(
        emission_factors.dtype
    )
    beliefs = np.empty_like(emission_factors)
    forward_message = 1
    for factor, belief in zip(emission_factors, beliefs):
        np.multiply(factor, forward_message, out=belief)
        belief /= belief.sum(axis=0)
        forward_message = transition_factors.T @ belief

    transition_counts = np.zeros(transitions.shape)
    beta = np.ones_like(emission_factors[0])
    for step in range(len(emission_factors) - 1, 0, -1):
        weighted_beta = emission_factors[step] * beta
        is_valid_step = step < lengths
        backward_message = transition_factors @ weighted_beta
        normalizer = (beliefs[step - 1] * backward_message).sum(axis=0)
        transition_counts += (
            beliefs[step - 1] * (is_valid_step / normalizer)
        ) @ weighted_beta.T
        beta = np.where(is_valid_step, backward_message / normalizer, 1)
        beliefs[step - 1] *= beta
    return beliefs, transition_counts * transition_factors
