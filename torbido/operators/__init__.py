"""DataFrame operators over readings and aligned observations."""
