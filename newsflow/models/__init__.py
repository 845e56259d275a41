"""Models trained on analyst labels, topics and prices as alternatives to hand-tuned rules."""
