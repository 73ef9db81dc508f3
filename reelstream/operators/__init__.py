"""DataFrame-to-DataFrame operators. None of them touches a connector."""
