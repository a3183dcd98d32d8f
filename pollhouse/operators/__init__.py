"""Source-agnostic DataFrame operators. All return exact results, even under heavy key skew."""
