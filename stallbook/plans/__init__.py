"""Business models defined as DataFrame transformations. `models.Models` wires them together."""
