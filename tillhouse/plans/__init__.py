"""Load plans: what each run loads and the order in which the layers are processed."""
