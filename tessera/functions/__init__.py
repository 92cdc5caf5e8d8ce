"""Column-level building blocks: grade scales, similarity formulas, HTML anchor parsing."""
