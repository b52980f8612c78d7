"""The batch jobs that move trips from the publisher through bronze and silver to gold."""
