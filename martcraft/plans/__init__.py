"""The retail pipeline and the analyses, tests and monitors built on it."""
