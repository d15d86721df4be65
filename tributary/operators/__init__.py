"""DataFrame operators of the contribution report: each takes inputs and rules, returns a DataFrame."""
