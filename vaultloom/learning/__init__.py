"""Matching and learned suggestions: similar titles, labels, folders, durations, topics, links."""
