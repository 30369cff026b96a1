"""CRM contacts and order attribution."""
