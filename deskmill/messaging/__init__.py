"""Set-based jobs for the chat service: validate, store and deliver messages, and update each user's chats."""
