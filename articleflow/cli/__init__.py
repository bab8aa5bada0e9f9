"""Command-line interface. Each public function in a command module is a command, and its parameters are the options."""
