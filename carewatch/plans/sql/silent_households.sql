-- needs: active_ticks
SELECT household, tick FROM silent
