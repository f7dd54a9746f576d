"""Column expressions for domain names, IP addresses, timestamps and parsing untrusted text."""
