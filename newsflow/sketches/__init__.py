"""Single-pass approximations using fixed-size, mergeable sketches, without shuffling articles."""
