"""DataFrame -> DataFrame transforms.  None of them triggers a Spark action."""
