"""Load jobs: landed deliveries to typed, reconciled partitions with verdicts, and the
publishing and maintenance jobs that follow them."""
