"""Jobs that compose operators to read inputs and publish new state."""
