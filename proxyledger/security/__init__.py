"""Security analytics: request attribution and suspicious behaviour detection."""
