"""Jobs that compose the operators: findings, summaries, reports and validation runs."""
