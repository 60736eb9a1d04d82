"""Graph algorithms over note links and task hierarchies."""
