"""Monthly jobs: each composes operators, validates the result and publishes it to the warehouse."""
