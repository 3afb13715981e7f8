"""End-to-end campaign dataflows built from the operators."""
