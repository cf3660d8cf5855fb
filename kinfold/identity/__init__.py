"""Identity resolution: match records to people, and people to their employers."""
